"""Default templates for the licence scan: SPDX identifiers with their standard notices, and full licence texts."""

from collections.abc import Iterable
from importlib import resources

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version."
)
# (SPDX identifier, name, version, release date)
_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
)
# Short and full names of the Creative Commons 4.0 licences.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-SA", "Attribution-ShareAlike"),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. {clause}"
    'This software is provided by the copyright holders and contributors "as is"'
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission. "
)

_NOTICES = (
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        "The ASF licenses this file to You under the Apache License, Version 2.0 (the License); you may not use "
        "this file except in compliance with the License.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD.format(clause="")),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", _BSD.format(clause=_NO_ENDORSEMENT)),
    *(
        (f"CC-{short}-4.0", f"Licensed under CC {short} 4.0")
        for short, _ in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        (
            f"CC-{short}-4.0",
            f"This work is licensed under a Creative Commons {full} 4.0 International License",
        )
        for short, full in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        (f"CC-{short}-4.0", f"Creative Commons {full} 4.0 International Public License")
        for short, full in _CREATIVE_COMMONS_LICENSES
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        (spdx, f"Licensed under the {name}, version {version}")
        for spdx, name, version, _ in _GNU_LICENSES
    ),
    *(
        (spdx, f"{name} Version {version}, {date}")
        for spdx, name, version, date in _GNU_LICENSES
    ),
    *(
        (spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, name, version, _ in _GNU_LICENSES
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    *_NOTICES,
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_NOTICES)
        if spdx != ALL_RIGHTS_RESERVED
    ),
)


def load_bundled_texts(licenses: Iterable[str]) -> list[tuple[str, str]]:
    """Return (SPDX identifier, full text) pairs for the ``licenses`` whose text is bundled with the library."""
    texts_dir = resources.files(__package__) / "license_texts"
    files = {file.name.removesuffix(".txt"): file for file in texts_dir.iterdir()}
    return [
        (spdx, files[spdx].read_text(encoding="utf-8"))
        for spdx in licenses
        if spdx in files
    ]
