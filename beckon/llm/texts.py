"""Convert Arrow text batches to bounded windows of code points for character-level processing in NumPy."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from beckon.llm.runtime import release_memory

WINDOW_CHARS = 1 << 18
CHUNKS_PER_WINDOW = 512

# Texts are concatenated with MARGIN copies of BOUNDARY_CODE around each, so no n-gram spans two texts.
BOUNDARY_CODE = 0
MARGIN = 4
SPACE = ord(" ")

_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=\w\w)\s(?=\w\w)")


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return (raw.decode(errors="replace") for raw in iter_text_bytes(texts))


def chunk_text(text: str) -> Iterator[str]:
    """Split a text into chunks of at most ``WINDOW_CHARS`` characters, at word boundaries where possible."""
    start = 0
    while len(text) - start > WINDOW_CHARS:
        boundary = _WORD_BOUNDARY_PATTERN.search(
            text, start + WINDOW_CHARS // 2, start + WINDOW_CHARS
        )
        end = boundary.start() if boundary else start + WINDOW_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def iter_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch text chunks into windows, yielding each chunk's row index and the window's ``code_points``."""
    row_indices, chunks, num_chars = [], [], 0
    for row_index, text in enumerate(iter_strings(texts)):
        for chunk in chunk_text(text):
            row_indices.append(row_index)
            chunks.append(chunk)
            num_chars += len(chunk)
            if num_chars >= WINDOW_CHARS or len(chunks) == CHUNKS_PER_WINDOW:
                yield np.array(row_indices), code_points(chunks)
                row_indices, chunks, num_chars = [], [], 0
    if chunks:
        yield np.array(row_indices), code_points(chunks)
    release_memory()


def code_points(chunks: Sequence[str]) -> np.ndarray:
    """Lowercase the chunks, concatenate them with boundary padding and return the code points."""
    padding = chr(BOUNDARY_CODE) * MARGIN
    joined = padding.join(
        ["", *(chunk.lower().replace(chr(BOUNDARY_CODE), " ") for chunk in chunks), ""]
    )
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32)


def chunk_offsets(codes: np.ndarray) -> np.ndarray:
    """Return the start offset of each chunk in a window, followed by the window length."""
    return np.flatnonzero(codes == BOUNDARY_CODE)[MARGIN - 1 :: MARGIN] + 1


def unicode_category_mask(*prefixes: str) -> np.ndarray:
    """Return a mask over all code points, true where the Unicode category starts with one of ``prefixes``."""
    return np.any(
        [
            np.strings.startswith(_unicode_categories(), prefix.encode())
            for prefix in prefixes
        ],
        axis=0,
    )


@cache
def _unicode_categories() -> np.ndarray:
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )
