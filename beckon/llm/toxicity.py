"""Toxicity scoring for deobfuscated text.

A single insult makes even a long text toxic, so the classifier is a noisy-OR: each feature (cue) in a text has
an independent probability of making it toxic. Features are built from fragments: whole words, word prefixes, or
character 5-grams within a word. Presence features fire wherever their fragment occurs, and no amount of clean text
offsets them. Fragments that occasionally occur in clean text become frequency features, which fire only at a
minimum rate in the whole text or in one passage, so that chance matches do not accumulate in long texts. Features
are learned from labels; the library ships no word list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from beckon.llm.arrays import lengths_to_offsets, splitmix64, to_list_array
from beckon.llm.deobfuscation import Deobfuscator, fit_deobfuscator, deobfuscate_text
from beckon.llm.runtime import configure_session, release_memory
from beckon.llm.texts import (
    MARGIN,
    SPACE,
    code_points,
    chunk_offsets,
    chunk_text,
    iter_strings,
    iter_windows,
)
from beckon.storage.scratch import pin, scratch_scope

_MIN_STEM_LENGTH = 3
_NGRAM_LENGTH = 5
# The six low bits of a fragment hash are zero. A feature stores its spacing there: the fragment must occur at least
# once per 2 ** spacing characters. The maximum spacing matches any text that contains the fragment.
_ANY_SPACING = 63
_MULTIPLIERS = (
    splitmix64(np.arange(64 + _NGRAM_LENGTH), 0).view(np.int64) | 1
) << _ANY_SPACING.bit_length()
_FILTER_BITS = 20

# Feature selection thresholds: the number of toxic examples, and the log-likelihood ratio against chance occurrence.
_MIN_SUPPORT = 3
_MIN_EVIDENCE = 8.0
_RIDGE = 0.1


@dataclass(frozen=True)
class FeatureIndex:
    """A sorted set of feature hashes for fast lookup."""

    hashes: np.ndarray

    def find(
        self, row_windows: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and matching feature indices, ordered by row."""
        # Append a sentinel that matches no fragment, so lookups past the last feature stay in bounds.
        fragments = np.append(self.hashes & ~_ANY_SPACING, 1)
        matches, positions, chunk_rows, chunk_sizes = (
            [np.empty(0, np.int64)] for _ in range(4)
        )
        chars_read = 0
        for rows, codes in row_windows:
            offsets = chunk_offsets(codes)
            for hashes, is_valid in _hash_fragments(codes):
                candidates = np.flatnonzero(
                    self._filter.take(hashes >> 64 - _FILTER_BITS) & is_valid
                )
                first_idx = self.hashes.searchsorted(hashes[candidates])
                is_match = fragments[first_idx] == hashes[candidates]
                chunk_idx = offsets.searchsorted(candidates[is_match], "right") - 1
                matches.append(rows[chunk_idx] << 32 | first_idx[is_match])
                positions.append(chars_read + candidates[is_match] - MARGIN * chunk_idx)
            chunk_rows.append(rows)
            chunk_sizes.append(np.diff(offsets) - MARGIN)
            chars_read += chunk_sizes[-1].sum()
        matches = np.concatenate(matches)
        lengths = np.bincount(np.concatenate(chunk_rows), np.concatenate(chunk_sizes))
        pairs, spacings = _spacing_buckets(
            matches, np.concatenate(positions), lengths[matches >> 32]
        )
        matched_fragments = fragments[pairs & 0xFFFFFFFF]
        starts = self.hashes.searchsorted(matched_fragments | spacings)
        counts = (
            self.hashes.searchsorted(matched_fragments | _ANY_SPACING, "right") - starts
        )
        return np.repeat(pairs >> 32, counts), np.repeat(
            starts - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())

    @cached_property
    def _filter(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.hashes >> 64 - _FILTER_BITS] = True
        return table


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model where P(clean) = exp(-(``leak`` + the summed ``weights`` of the text's features))."""

    deobfuscator: Deobfuscator
    cues: FeatureIndex
    weights: np.ndarray
    leak: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        deobfuscated = (
            (rows, self.deobfuscator.restore(codes))
            for rows, codes in iter_windows(texts)
        )
        rows, features = self.cues.find(deobfuscated)
        return -np.expm1(
            -self.leak - np.bincount(rows, self.weights[features], len(texts))
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 10_000,
) -> ToxicityModel:
    """Fit a model on ``docs_df`` (``doc_id``, ``text``) and ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1).

    The character model is fitted on all texts. The classifier is fitted on at most ``max_examples`` labelled
    ids, sampled by hash, and uses at most ``max_features`` features. Exact and near duplicates count as one
    example, so that rare words in a heavily duplicated text are not selected as features.

    Null labels and labels with a null id are ignored. An id is toxic if any of its labels is toxic. If an id has
    multiple texts, the first in sort order is used. Without toxic examples, all scores are low.
    """
    spark = configure_session(docs_df.sparkSession)
    deobfuscator = fit_deobfuscator(docs_df)
    with scratch_scope(spark):
        examples_df = pin(_examples(docs_df, labels_df, deobfuscator, max_examples))
        candidates, clean_counts = _select_candidate_features(examples_df, max_features)
        num_clean = examples_df.filter(~col("toxic")).count()

        @arrow_udf("array<int>")
        def extract_features(texts: pa.Array) -> pa.Array:
            rows, features = candidates.find(iter_windows(texts))
            return to_list_array(
                features.astype(np.int32), np.bincount(rows, minlength=len(texts))
            )

        toxic_features = (
            examples_df.filter("toxic")
            .select(extract_features("text"))
            .toArrow()[0]
            .combine_chunks()
        )
    weights, leak = _NoisyOr(candidates, toxic_features, clean_counts, num_clean).fit()
    keep_mask = weights > 1e-3
    return ToxicityModel(
        deobfuscator,
        FeatureIndex(candidates.hashes[keep_mask]),
        weights[keep_mask],
        leak,
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    name: str = "toxicity",
) -> DataFrame:
    """Add or replace the column ``name`` with the probability that each text is toxic.

    Scores depend only on the text, so duplicates score equally. Null and empty texts get the minimum score,
    as does any text with no matching features. Long texts are processed in full, in windows of bounded size.
    All rows and other columns are preserved, there is no shuffle, and empty input gives an empty result.
    """
    broadcast_model = configure_session(docs_df.sparkSession).sparkContext.broadcast(
        model
    )

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return docs_df.withColumn(
        name, toxicity.asNondeterministic()(col(text_col).cast("string"))
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all columns unchanged."""
    scored_df = score_toxicity(
        docs_df.select(struct("*").alias("values")), model, "values.text"
    )
    return scored_df.filter(col("toxicity") < threshold).select("values.*")


def _examples(
    docs_df: DataFrame, labels_df: DataFrame, deobfuscator: Deobfuscator, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows of deobfuscated ``text`` and ``toxic``, deduplicated per label by MinHash."""
    ids_df = (
        labels_df.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample_df = ids_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    texts_df = labelled_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    deobfuscated_df = deobfuscate_text(texts_df, deobfuscator, name="text").withColumn(
        "words", split("text", " ")
    )
    starts = sequence(lit(1), greatest(size("words") - 4, lit(1)))
    shingles = transform(starts, lambda start: xxhash64(F.slice("words", start, 5)))
    deduplicated_df = deobfuscated_df.groupBy("toxic", array_min(shingles)).agg(
        F.min("text").alias("text")
    )
    return deduplicated_df.select("text", "toxic")


def _select_candidate_features(
    examples_df: DataFrame, limit: int
) -> tuple[FeatureIndex, np.ndarray]:
    """Return up to ``limit`` features found in more toxic than clean examples, with their clean example counts."""
    counts_df = examples_df.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    counts_df = counts_df.withColumn(
        "fragment", col("feature").bitwiseAND(~_ANY_SPACING)
    ).repartition("fragment")
    agg_df = counts_df.groupBy("fragment", "feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # An example matches its own spacing and all wider ones. Candidate rates come only from toxic examples.
    window = (
        Window.partitionBy("fragment")
        .orderBy("feature")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    frequency = when(col("toxic") > 0, col("feature"))
    presence = when(col("next").isNull(), col("fragment") + _ANY_SPACING)
    cumulative_df = agg_df.withColumn(
        "next", lead("feature").over(Window.partitionBy("fragment").orderBy("feature"))
    ).select(
        array(frequency, presence).alias("offered"),
        *(F.sum(label).over(window).alias(label) for label in ("toxic", "clean")),
    )
    totals_df = cumulative_df.select(
        explode("offered").alias("feature"), "toxic", "clean"
    ).dropna()
    margin = col("toxic") - col("clean")
    top_df = (
        totals_df.filter((col("toxic") >= _MIN_SUPPORT) & (margin > 0))
        .orderBy(margin.desc(), "feature")
        .limit(limit)
    )
    table = top_df.toArrow().sort_by("feature")
    return FeatureIndex(table["feature"].to_numpy()), table["clean"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean document frequencies, in batches of up to 500 examples."""
    for batch in batches:
        for examples in batched(
            zip(iter_strings(batch["text"]), batch["toxic"].to_pylist(), strict=True),
            500,
        ):
            feature_sets = [_distinct_features(text) for text, _ in examples]
            is_toxic = np.repeat(
                [label for _, label in examples],
                [len(features) for features in feature_sets],
            )
            encoded = pa.array(np.concatenate(feature_sets)).dictionary_encode()
            indices, num_features = encoded.indices.to_numpy(), len(encoded.dictionary)
            counts = [
                np.bincount(indices[mask], minlength=num_features)
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["feature", "toxic", "clean"]
            )
        release_memory()


def _distinct_features(text: str) -> np.ndarray:
    """Return the distinct fragment hashes of a deobfuscated text, each with its spacing in the low bits."""
    occurrences, positions, chars_read = [], [], 0
    for chunk in chunk_text(text):
        for hashes, is_valid in _hash_fragments(code_points([chunk])):
            occurrences.append(hashes[is_valid])
            positions.append(chars_read + np.flatnonzero(is_valid))
        chars_read += len(chunk)
    occurrences = np.concatenate(occurrences)
    fragments, spacings = _spacing_buckets(
        occurrences,
        np.concatenate(positions),
        np.broadcast_to(chars_read, len(occurrences)),
    )
    return fragments | spacings


def _spacing_buckets(
    keys: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` and their spacing buckets, ceil(log2(characters per occurrence)).

    Each occurrence has a position, ascending within its key, and the length of its text. The spacing is the smaller
    of the whole-text spacing and that of the densest passage. The whole-text count is discounted by 0.5 because
    small counts overestimate the rate. A passage spans one more occurrence each time the total count doubles, so
    chance clusters stay rare at any text length.
    """
    order = keys.argsort(kind="stable")
    keys, positions = keys[order], positions[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts = np.diff(starts, append=len(keys))
    gaps = np.repeat(np.ceil(np.log2(counts)).astype(np.int64) + 1, counts)
    passage_ends = np.arange(len(keys)) + gaps
    local_spacings = np.where(
        passage_ends < np.repeat(starts + counts, counts),
        (positions.take(passage_ends, mode="clip") - positions) / gaps,
        np.inf,
    )
    spacings = np.minimum(
        lengths[order[starts]] / (counts - 0.5),
        np.minimum.reduceat(local_spacings, starts),
    )
    return keys[starts], np.ceil(np.log2(np.maximum(spacings, 1))).astype(np.int64)


def _hash_fragments(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and a validity mask for word prefixes, then for character n-grams.

    Entry i describes the fragment ending at position i + 1. A word includes its trailing space, which
    distinguishes a whole word from an identical prefix.
    """
    chars = np.maximum(codes, SPACE).astype(np.int64)
    boundaries = np.flatnonzero(chars == SPACE)
    word_starts = np.repeat(boundaries[:-1], np.diff(boundaries))
    prefix_lengths = np.arange(1, len(chars)) - word_starts
    cumulative_sums = lengths_to_offsets(
        chars[1:] * _MULTIPLIERS.take(prefix_lengths & 63)
    )
    yield cumulative_sums[1:] - cumulative_sums.take(
        word_starts
    ), prefix_lengths >= _MIN_STEM_LENGTH

    ngrams = np.zeros(len(prefix_lengths), np.int64)
    for shift in range(_NGRAM_LENGTH):
        ngrams[_NGRAM_LENGTH - 2 :] += (
            chars[shift : len(chars) - _NGRAM_LENGTH + 1 + shift]
            * _MULTIPLIERS[64 + shift]
        )
    yield ngrams, prefix_lengths >= _NGRAM_LENGTH


class _NoisyOr:
    """Estimator for noisy-OR feature weights. Clean examples enter the likelihood only through their counts."""

    def __init__(
        self,
        candidates: FeatureIndex,
        toxic_features: pa.ListArray,
        clean_counts: np.ndarray,
        num_clean: int,
    ):
        self.fragments = candidates.hashes & ~_ANY_SPACING
        self.spacings = candidates.hashes & _ANY_SPACING
        self.rows = pc.list_parent_indices(toxic_features).to_numpy()
        self.cues = toxic_features.flatten().to_numpy()
        self.toxic = len(toxic_features)
        self.clean = num_clean
        self.in_clean = clean_counts

    def fit(self) -> tuple[np.ndarray, float]:
        """Run forward selection: add features significant among unexplained examples and refit until none remain."""
        selected = np.zeros(len(self.in_clean), bool)
        unexplained = np.ones(self.toxic, bool)
        weights, leak = self._weigh(selected)
        while (newly_selected := self._outstanding(selected, unexplained)).any():
            selected |= newly_selected
            weights, leak = self._weigh(selected)
            unexplained = np.bincount(
                self.rows, weights[self.cues], self.toxic
            ) < np.log(2)
        return weights, leak

    def _outstanding(self, selected: np.ndarray, unexplained: np.ndarray) -> np.ndarray:
        """Return a mask of features to add: the highest-evidence one per fragment, breaking ties by widest spacing.

        An example whose strongest feature is a frequency feature provides no evidence for weaker ones. Otherwise,
        rare words with the same stem, absent from the clean examples only by chance, would become presence features.
        """
        evidence = self._evidence(unexplained)
        unexplained = unexplained.copy()
        newly_selected = np.zeros_like(selected)
        ranked = np.lexsort((-self.spacings, -evidence))
        ranked = ranked[~selected[ranked] & (evidence[ranked] >= _MIN_EVIDENCE)]
        unassigned = np.ones(self.toxic, bool)
        for feature in ranked[
            np.sort(np.unique(self.fragments[ranked], return_index=True)[1])
        ]:
            if evidence[feature] < _MIN_EVIDENCE:
                continue
            rows = self.rows[self.cues == feature]
            rows = rows[unassigned[rows]]
            newly_selected[feature], unassigned[rows] = True, False
            if len(rows) and self.spacings[feature] != _ANY_SPACING:
                unexplained[rows] = False
                evidence = self._evidence(unexplained)
        return newly_selected

    def _evidence(self, unexplained: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of each feature's toxic rate against the base rate."""
        support = np.bincount(
            self.cues[unexplained[self.rows]], minlength=len(self.in_clean)
        )
        base_rate = (unexplained.sum() + 0.5) / (unexplained.sum() + self.clean + 1)
        toxic_rate = np.clip(
            support / np.maximum(support + self.in_clean, 1), base_rate, 1 - 1e-12
        )
        ratio = support * np.log(toxic_rate / base_rate) + self.in_clean * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        return np.where(support >= _MIN_SUPPORT, ratio, 0.0)

    def _weigh(self, selected: np.ndarray) -> tuple[np.ndarray, float]:
        """Maximise the ridge-penalised likelihood using damped multiplicative updates that keep weights positive."""
        rows = self.rows[selected[self.cues]]
        features = self.cues[selected[self.cues]]
        weights, leak = selected * 0.01, 0.1
        for _ in range(500):
            activation = np.minimum(
                leak + np.bincount(rows, weights[features], self.toxic), 50
            )
            positive_grad = 1 / np.expm1(activation)
            negative_grad = self.in_clean + _RIDGE * weights + 1e-12
            weights *= (
                np.clip(
                    np.bincount(features, positive_grad[rows], len(weights))
                    / negative_grad,
                    1e-2,
                    1e2,
                )
                ** 0.08
            )
            leak *= ((positive_grad.sum() + 0.1 / leak) / (self.clean + 1)) ** 0.5
        return weights, float(leak)
