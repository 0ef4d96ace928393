"""Noisy-channel decoding of text obfuscated with leetspeak, spacing or repeated characters.

Each observed character is a slot in a lattice, with a set of candidate decodings and a cost for each.
The Viterbi algorithm finds the lowest-cost path under those costs and a character trigram model of the
corpus. Two consecutive unambiguous slots determine the model state, so the lattice splits into short
independent segments, and only those need to be searched. All costs are negative natural logarithms.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from beckon.llm.runtime import configure_session
from beckon.llm.texts import (
    BOUNDARY_CODE,
    MARGIN,
    SPACE,
    unicode_category_mask,
    iter_windows,
)

# Maps each substitute character to the letters it can represent. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "<": "c",
    "@": "a",
    "|": "li",
    "£": "l",
    "€": "e",
}
# Homoglyphs that also appear next to words in unobfuscated text.
PUNCTUATION = "!#(*+<|"

_AS_LETTER = 2.0
_AS_PUNCTUATION = 4.0
_AS_ITSELF = 12.0

# Reasons a slot may be dropped, and the cost of dropping it relative to keeping it as written.
_NEEDED, _STRETCHED, _SPELLED_OUT, _PUNCTUATED, _DOUBLED, _SPLIT = range(6)
_DROP_COST = np.array([np.inf, 0.0, -5.0, 3.0, 6.0, 10.0], np.float32)

# Double letters and word separators are very common. The lattice branches on one only if dropping it
# in isolation costs within this beam width of keeping it, or if it is next to another branch.
_BEAM = 1.0

_EDGE, _GAP, _MARK, _LETTER, _GLYPH, _INVISIBLE = range(6)

# Model vocabulary: the word boundary, a to z, 36 buckets for all other letters, and an "unsure" symbol.
_SYMBOLS, _BOUNDARY, _UNSURE = 64, 0, 63
_SMOOTHING = 0.001
_DROPPED = 1
_MAX_REMEMBERED, _LONGEST_REMEMBERED = 200_000, 32


class Deobfuscator:
    """Viterbi decoder backed by a character trigram model."""

    def __init__(self, trigram_counts: np.ndarray):
        counts = trigram_counts.reshape((_SYMBOLS,) * 3).astype(np.float64)
        counts[_UNSURE] = counts[:, _UNSURE] = counts[:, :, _UNSURE] = 0
        likelihood = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            total = ngram_counts.sum(axis=-1, keepdims=True)
            prior = 10 + _SMOOTHING * total
            likelihood = (ngram_counts + prior * likelihood) / (total + prior)
        self.cost = -np.log(likelihood).astype(np.float32).ravel()
        self._solved: dict[bytes, np.ndarray] = {}

    def restore(self, codes: np.ndarray) -> np.ndarray:
        """Decode a window of code points into its most likely letters, with single spaces between words."""
        codes, kinds, drop_reasons = _build_slots(codes)
        branches = self._branches(codes, kinds, drop_reasons)
        slots = codes.copy()
        slots[branches] |= drop_reasons[branches].astype(np.uint32) << 24
        for start, end in zip(
            *(bound.tolist() for bound in _find_runs(branches, 2)), strict=True
        ):
            codes[start : end + 2] = self._solve(slots[start - 2 : end + 2])
        codes = codes[codes != _DROPPED]
        return np.delete(
            codes, np.flatnonzero((codes[:-1] == SPACE) & (codes[1:] == BOUNDARY_CODE))
        )

    def restore_texts(self, texts: pa.Array) -> pa.Array:
        restored: list[list[str]] = [[] for _ in range(len(texts))]
        for rows, codes in iter_windows(texts):
            chunks = (
                self.restore(codes)
                .tobytes()
                .decode("utf-32-le")
                .split(chr(BOUNDARY_CODE) * MARGIN)[1:-1]
            )
            for row, chunk in zip(rows, chunks, strict=True):
                restored[row].append(chunk)
        return pa.array(
            [" ".join(filter(None, chunks)) for chunks in restored], pa.string()
        )

    def _branches(
        self, codes: np.ndarray, kinds: np.ndarray, drop_reasons: np.ndarray
    ) -> np.ndarray:
        """Return the positions of slots with more than one candidate decoding."""
        is_branch = _is_suspicious(kinds, drop_reasons)
        prunable = np.flatnonzero(drop_reasons >= _DOUBLED)
        symbols = _symbol_table().take(codes)
        a, b, c, d, e = (
            symbols.take(prunable + shift).astype(np.int32) for shift in range(-2, 3)
        )
        keep_cost = self._price(a, b, c) + self._price(b, c, d) + self._price(c, d, e)
        drop_cost = (
            self._price(a, b, d)
            + self._price(b, d, e)
            + _DROP_COST[drop_reasons[prunable]]
        )
        is_branch[prunable[drop_cost < keep_cost + _BEAM]] = True
        doubled = prunable[drop_reasons[prunable] == _DOUBLED]
        near_branch = np.any(
            [is_branch[doubled + shift] for shift in (-2, -1, 1, 2)], axis=0
        )
        is_consecutive = (drop_reasons[doubled - 2] == _DOUBLED) | (
            drop_reasons[doubled + 2] == _DOUBLED
        )
        is_branch[doubled[near_branch | is_consecutive]] = True
        drop_reasons[doubled[is_consecutive]] = _STRETCHED
        return np.flatnonzero(is_branch)

    def _price(self, first, second, third):
        return self.cost.take((first * _SYMBOLS + second) * _SYMBOLS + third)

    def _solve(self, slots: np.ndarray) -> np.ndarray:
        """Return the best path through a segment. Short segments recur, so their paths are cached."""
        if len(slots) > _LONGEST_REMEMBERED:
            return self._best_path(slots.tolist())
        if (cache_key := slots.tobytes()) not in self._solved:
            if len(self._solved) == _MAX_REMEMBERED:
                self._solved.clear()
            self._solved[cache_key] = self._best_path(slots.tolist())
        return self._solved[cache_key]

    def _best_path(self, slots: list[int]) -> np.ndarray:
        """Viterbi-decode every slot after the first two. A state is the last two decoded symbols."""
        to_symbol = _symbol_table().item
        trigram_cost = self.cost.item
        paths = {to_symbol(slots[0]) * _SYMBOLS + to_symbol(slots[1]): (0.0, -1)}
        backpointers: list[tuple[int, int]] = []
        for slot in slots[2:]:
            best: dict[int, tuple[float, int, int]] = {}
            for state, (cost, step) in paths.items():
                for code, channel_cost in _decoding_candidates(slot):
                    if code == _DROPPED or (
                        to_symbol(code) == _BOUNDARY == state % _SYMBOLS
                    ):
                        next_state = state
                        candidate = (
                            cost + channel_cost,
                            step,
                            BOUNDARY_CODE if code == BOUNDARY_CODE else _DROPPED,
                        )
                    else:
                        trigram = state * _SYMBOLS + to_symbol(code)
                        next_state = trigram % _SYMBOLS**2
                        candidate = (
                            cost + channel_cost + trigram_cost(trigram),
                            step,
                            code,
                        )
                    best[next_state] = min(candidate, best.get(next_state, candidate))
            paths = {}
            for state, (cost, step, code) in best.items():
                paths[state] = (cost, len(backpointers))
                backpointers.append((step, code))
        _, step = min(paths.values())
        path = np.empty(len(slots) - 2, np.uint32)
        for position in reversed(range(len(path))):
            step, path[position] = backpointers[step]
        return path


def fit_deobfuscator(docs: DataFrame, text_col: str = "text") -> Deobfuscator:
    """Fit the model on character trigram counts, excluding trigrams that overlap likely obfuscation."""
    configure_session(docs.sparkSession)
    texts = docs.select(col(text_col).cast("string"))
    totals = (
        texts.mapInArrow(_count_trigrams, "trigram long, hits long")
        .groupBy("trigram")
        .sum("hits")
        .toArrow()
    )
    counts = np.zeros(_SYMBOLS**3, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return Deobfuscator(counts)


def deobfuscate_text(
    docs: DataFrame,
    deobfuscator: Deobfuscator,
    text_col: str = "text",
    name: str = "restored",
) -> DataFrame:
    """Add column ``name`` with the full deobfuscated text in lowercase, or '' if it is null or has no words."""
    broadcast_model = configure_session(docs.sparkSession).sparkContext.broadcast(
        deobfuscator
    )

    @arrow_udf("string")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.restore_texts(texts)

    return docs.withColumn(
        name, deobfuscate_udf.asNondeterministic()(col(text_col).cast("string"))
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**3, np.int64)
    for batch in batches:
        for _, window in iter_windows(batch.column(0)):
            codes, kinds, drop_reasons = _build_slots(window)
            symbols = _symbol_table().take(codes).astype(np.int32)
            symbols[_is_suspicious(kinds, drop_reasons)] = _UNSURE
            trigrams = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[
                2:
            ]
            counts += np.bincount(trigrams, minlength=len(counts))
    # Window padding produces consecutive boundaries, which never occur in restored text.
    counts[:: _SYMBOLS**2] = 0
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"trigram": observed, "hits": counts[observed]})


def _build_slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a window to lattice slots and return their code points, character kinds and drop reasons."""
    kinds = _char_kind_table().take(codes)
    if (is_invisible := kinds == _INVISIBLE).any():
        codes = codes[~is_invisible]
        kinds = kinds[~is_invisible]
    _unmark_literal_symbols(kinds)

    # Collapse consecutive separators into one space, and truncate runs of the same character to two.
    is_separator = (kinds == _GAP) | (kinds == _MARK)
    is_word_char = kinds >= _LETTER
    codes = np.where(is_separator, np.uint32(SPACE), codes)
    is_repeat = is_word_char & (codes == np.roll(codes, 1))
    is_excess = is_repeat & np.roll(is_repeat, 1)
    drop_reasons = is_repeat * np.uint8(_DOUBLED) + is_separator * np.uint8(_SPLIT)
    drop_reasons[(kinds == _MARK) & np.roll(is_word_char, -1)] = _PUNCTUATED
    drop_reasons[np.roll(is_excess, -1)] = _STRETCHED
    keep_idx = np.flatnonzero(~(is_excess | (is_separator & ~np.roll(is_word_char, 1))))
    codes = codes.take(keep_idx)
    kinds = kinds.take(keep_idx)
    drop_reasons = drop_reasons.take(keep_idx)

    is_word_char = kinds >= _LETTER
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    drop_reasons[np.roll(is_isolated, 1) & np.roll(is_isolated, -1)] = _SPELLED_OUT
    drop_reasons[~is_word_char & ~np.roll(is_word_char, -1)] = _NEEDED
    return codes, kinds, drop_reasons


def _unmark_literal_symbols(kinds: np.ndarray) -> None:
    """Reclassify homoglyphs as literals (e.g. numbers) unless adjacent to a letter or a spelled-out word."""
    positions = np.flatnonzero(kinds == _GLYPH)
    starts, ends = _find_runs(positions, 1)
    is_word_char = kinds >= _LETTER
    spelled_out = (is_word_char[starts - 2] & ~is_word_char[starts - 3]) | (
        is_word_char[ends + 1] & ~is_word_char[ends + 2]
    )
    in_word = (
        is_word_char[starts - 1]
        | is_word_char[ends]
        | (spelled_out & (ends - starts == 1))
    )
    kinds[positions[np.repeat(~in_word, ends - starts)]] = _MARK


def _is_suspicious(kinds: np.ndarray, drop_reasons: np.ndarray) -> np.ndarray:
    return (kinds == _GLYPH) | ((drop_reasons != _NEEDED) & (drop_reasons < _DOUBLED))


def _find_runs(positions: np.ndarray, max_gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of sorted positions at most ``max_gap`` apart."""
    breaks = np.flatnonzero(np.diff(positions) > max_gap)
    return (
        np.append(positions[:1], positions[breaks + 1]),
        np.append(positions[breaks], positions[-1:]) + 1,
    )


@cache
def _decoding_candidates(slot: int) -> list[tuple[int, float]]:
    """Return the candidate decodings of a slot as (code point, channel cost) pairs."""
    char = chr(slot & 0xFFFFFF)
    drop_reason = slot >> 24
    if char in HOMOGLYPHS:
        candidates = [(ord(letter), _AS_LETTER) for letter in HOMOGLYPHS[char]]
        candidates.append(
            (SPACE, _AS_PUNCTUATION if char in PUNCTUATION else _AS_ITSELF)
        )
    else:
        candidates = [(ord(char), 0.0)]
    return (
        candidates
        if drop_reason == _NEEDED
        else [*candidates, (_DROPPED, float(_DROP_COST[drop_reason]))]
    )


@cache
def _char_kind_table() -> np.ndarray:
    kinds = np.where(unicode_category_mask("L", "M"), _LETTER, _MARK).astype(np.uint8)
    kinds[unicode_category_mask("Z", "Cc")] = _GAP
    kinds[unicode_category_mask("Cf")] = _INVISIBLE
    kinds[list(map(ord, HOMOGLYPHS))] = _GLYPH
    kinds[BOUNDARY_CODE] = _EDGE
    return kinds


@cache
def _symbol_table() -> np.ndarray:
    codes = np.arange(len(_char_kind_table()))
    symbols = np.where(
        _char_kind_table() == _LETTER, 27 + codes % 36, _BOUNDARY
    ).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = range(1, 27)
    return symbols
