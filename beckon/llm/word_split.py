"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from beckon.llm.arrays import lengths_to_offsets
from beckon.llm.texts import SPACE, iter_strings

# The pre-tokenization pattern that published byte-level BPE tokenizers apply before any merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes and character classes that SPLIT_PATTERN matches.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text as UTF-8 bytes. A null text yields an empty list.

    The default pattern is vectorized across all texts, which avoids creating a Python object per word.
    """
    strings = list(iter_strings(texts))
    if pattern != SPLIT_PATTERN:
        return pa.array(
            [regex.findall(pattern, text) for text in strings], pa.list_(pa.binary())
        )

    joined = "".join(strings)
    text_offsets = lengths_to_offsets([len(text) for text in strings])
    is_word_start = _word_start_mask(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), text_offsets
    )
    content = joined.encode()
    is_leading_byte = np.append(np.frombuffer(content, np.uint8) & 0xC0 != 0x80, True)
    is_word_start_byte = np.zeros_like(is_leading_byte)
    is_word_start_byte[is_leading_byte] = is_word_start
    offsets = np.flatnonzero(is_word_start_byte).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return pa.ListArray.from_arrays(
        np.flatnonzero(is_word_start).searchsorted(text_offsets), words
    )


def _word_start_mask(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a word in the concatenated texts, plus a trailing True sentinel."""
    kinds = _char_kind_table()[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= kinds[1:] != kinds[:-1]

    # Split the last whitespace character before a word from its run. If it is a space, it becomes the word's prefix.
    last_whitespace = np.flatnonzero(
        (kinds == _WHITE) & is_word_start[1:] & ~is_text_boundary[1:]
    )
    is_word_start[last_whitespace], is_word_start[last_whitespace + 1] = (
        True,
        code_points[last_whitespace] != SPACE,
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )
    return is_word_start


@cache
def _char_kind_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    kinds = np.full(len(all_chars), _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\s+")):
        for run in regex.finditer(pattern, all_chars):
            kinds[run.start() : run.end()] = kind
    return kinds
