import math
from collections import Counter

import pytest

from beckon.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    load_bundled_texts,
)
from beckon.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import assert_no_python_udfs
from tests.support import collect_sorted_rows

FILES_SCHEMA = "doc_id long, path string, text string"

# The files and their copyright holders are synthetic test data.
MIT = "Released under the MIT License."
APACHE_LICENSE = "Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\nTERMS AND CONDITIONS"
WRAPPED_GPL_HEADER = """/* Copyright 2020 Somebody. All rights reserved.
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */
int main(void) { return 0; }"""


def test_classifies_license_notices_anywhere_in_text(frame):
    filler = "Nothing of note stands in this line.\n" * 20_000
    cases = [
        *((text, spdx) for spdx, text in TEMPLATES),
        (WRAPPED_GPL_HEADER, "GPL-2.0"),
        (f"{filler}{MIT}", "MIT"),
        (
            "Some prose comes first. Licenced under CC BY-NC 4.0. Then it goes on.",
            "CC-BY-NC-4.0",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Copyright 2020 Somebody. All rights reserved.", ALL_RIGHTS_RESERVED),
        (
            "The harbour asks for a fishing license, which students of MIT get with permission.",
            None,
        ),
        (filler, None),
        ("", None),
        (None, None),
    ]
    result = scan_licenses(
        frame(FILES_SCHEMA, *[(n, None, text) for n, (text, _) in enumerate(cases)])
    )
    assert collect_sorted_rows(result, "doc_id", "license") == [
        (n, spdx) for n, (_, spdx) in enumerate(cases)
    ]
    assert_no_python_udfs(result)


def test_detects_notices_with_line_breaks_before_or_within_key_phrase(frame):
    mpl_header = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    cases = [
        (mpl_header, "MPL-2.0"),
        (
            "import os\n# Distributed under the Apache\n# License, Version 2.0.",
            "Apache-2.0",
        ),
        ("released under the MIT\nLicense.", "MIT"),
        (
            "released under the GNU Affero\nGeneral Public License, version 3.",
            "AGPL-3.0",
        ),
        ("# Copyright 2020 Somebody. All rights\n# reserved.", ALL_RIGHTS_RESERVED),
    ]
    result = scan_licenses(
        frame(FILES_SCHEMA, *[(n, None, text) for n, (text, _) in enumerate(cases)])
    )
    assert collect_sorted_rows(result, "doc_id", "license", "similarity") == [
        (n, spdx, 1.0) for n, (_, spdx) in enumerate(cases)
    ]


def test_files_inherit_from_nearest_ancestor_with_license_file(frame, many_partitions):
    files = {
        "a/LICENSE": (APACHE_LICENSE, "Apache-2.0", "license_file", "a/LICENSE"),
        "a/b/c/deep.txt": (None, "Apache-2.0", "inherited", "a/LICENSE"),
        "./a//b/untidy.txt": ("", "Apache-2.0", "inherited", "a/LICENSE"),
        "a/b/license.py": ("pass", "Apache-2.0", "inherited", "a/LICENSE"),
        "a/b/own.c": (WRAPPED_GPL_HEADER, "GPL-2.0", "header", "a/b/own.c"),
        "a/lib/COPYING.md": (MIT, "MIT", "license_file", "a/lib/COPYING.md"),
        "a/lib/LICENSE-MIT": (MIT, "MIT", "license_file", "a/lib/LICENSE-MIT"),
        "a/lib/x/y.txt": ("plain", "MIT", "inherited", "a/lib/COPYING.md"),
        "a/secret/LICENSE": (
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "a/secret/LICENSE",
        ),
        "a/secret/z.txt": ("plain", UNRECOGNISED, "inherited", "a/secret/LICENSE"),
        "ab/beside.txt": ("plain", None, None, None),
        "top.txt": ("plain", None, None, None),
        None: ("plain", None, None, None),
    }
    rows = [(None, path, text, "x", "y") for path, (text, *_) in files.items()] * 2
    result = scan_licenses(
        frame(f"{FILES_SCHEMA}, license string, folder string", *rows)
    )
    actual = Counter(
        collect_sorted_rows(result, "path", "license", "origin", "license_path")
    )
    assert actual == {(path, *expected): 2 for path, (_, *expected) in files.items()}


def test_identifies_license_files_by_full_text(frame):
    texts = dict(load_bundled_texts(dict(TEMPLATES)))
    # Synthetic variants: one license without its title and appendix, and two retitled as closely related licenses.
    variants = [
        (
            "Apache-2.0",
            texts["Apache-2.0"]
            .partition("1. Definitions.")[2]
            .partition("APPENDIX")[0],
        ),
        ("CC-BY-NC-4.0", texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial")),
        (
            "AGPL-3.0",
            texts["GPL-3.0"]
            .replace("GNU G", "GNU Affero G")
            .replace("29 June", "19 November"),
        ),
    ]
    cases = list(
        enumerate(
            [
                ("CC0-1.0", f"Copyright Somebody\n{texts['CC0-1.0']}"),
                *texts.items(),
                *variants,
            ]
        )
    )
    files = [
        row
        for n, (_, text) in cases
        for row in ((n, f"{n}/LICENSE", text), (n, f"{n}/code.c", ""))
    ]
    actual = collect_sorted_rows(
        scan_licenses(frame(FILES_SCHEMA, *files)), "doc_id", "license", "similarity"
    )
    assert Counter(row[:2] for row in actual) == {
        (n, spdx): 2 for n, (spdx, _) in cases
    }
    assert min(similarity for *_, similarity in actual) > 0.9


def test_similarity_is_tf_idf_cosine_and_inherited_from_root_license(frame):
    templates = [("one", "red green"), ("two", "red blue")]
    files = frame(FILES_SCHEMA, (1, "LICENSE", "Red green green pink"), (2, "x/y", ""))
    red_idf = 1.0
    green_idf = math.log(3 / 2) + 1
    pink_idf = math.log(3) + 1
    green_tf_idf = (1 + math.log(2)) * green_idf
    cosine = (
        (red_idf * red_idf + green_tf_idf * green_idf)
        / math.hypot(red_idf, green_tf_idf, pink_idf)
        / math.hypot(red_idf, green_idf)
    )
    assert (
        collect_sorted_rows(scan_licenses(files, templates), "license", "similarity")
        == [("one", pytest.approx(cosine))] * 2
    )


def test_empty_input_returns_no_rows(frame):
    assert scan_licenses(frame(FILES_SCHEMA)).count() == 0
