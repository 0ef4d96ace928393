"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random sign vector. A trigram vector is the element-wise product (binding) of its letter
vectors, each rotated by its position. A text's profile is the sum (bundling) of its trigram vectors, and a
language's prototype is the sum of its text profiles. Texts are classified by cosine similarity to the prototypes.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    log2,
    posexplode,
    regexp_count,
    sort_array,
    struct,
)

from beckon.llm.arrays import splitmix64
from beckon.llm.runtime import configure_session
from beckon.llm.texts import SPACE, unicode_category_mask, chunk_offsets, iter_windows
from beckon.session import create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_TRIGRAMS_PER_BATCH = 2048
_TEXTS_PER_BATCH = 1024
_LENGTH_CLASSES = 32


@dataclass(frozen=True)
class Profiler:
    """Encodes texts as integer-valued profiles of length ``dimensions``, which must be a multiple of 256."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 256 or self.dimensions % 256:
            raise ValueError("dimensions must be a positive multiple of 256")

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Sum the text profiles in each of ``num_groups`` groups. ``group_ids`` gives the group of each text.

        Each trigram is weighted by the rounded square root of its count in a text, so that repeated trigrams
        cannot dominate. Integer sums are exact, so results do not depend on how texts are batched.
        """
        profiles = np.zeros((num_groups, self.dimensions))
        for rows, codes in iter_windows(texts):
            chunk_ids, trigram_ids, trigrams = _trigrams(codes)
            window_groups, group_idx = np.unique(group_ids[rows], return_inverse=True)
            membership = (group_idx == np.arange(len(window_groups))[:, None]).astype(
                np.float32
            )
            for start in range(0, len(trigrams), _TRIGRAMS_PER_BATCH):
                batch = trigrams[start : start + _TRIGRAMS_PER_BATCH]
                positions = np.flatnonzero(
                    (trigram_ids >= start) & (trigram_ids < start + len(batch))
                )
                flat_idx = chunk_ids.take(positions) * len(batch) + (
                    trigram_ids.take(positions) - start
                )
                counts = np.bincount(
                    flat_idx, minlength=len(rows) * len(batch)
                ).reshape(len(rows), -1)
                weights = np.rint(np.sqrt(counts, dtype=np.float32))
                weights = (
                    weights[group_idx.argsort()]
                    if len(window_groups) == len(rows)
                    else membership @ weights
                )
                profiles[window_groups] += weights @ self.trigram_vectors(batch)
        return profiles

    def trigram_vectors(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the sign vectors of trigrams, each packed as three 21-bit code points.

        Signs stay bit-packed until the last step, so multiplication is an XOR and rotation shifts 64-bit words.
        """
        word_idx = np.arange(self.dimensions // 64)
        packed = np.zeros((len(trigrams), len(word_idx)), np.uint64)
        for position in range(3):
            letters = trigrams[:, None] >> 21 * position & 0x1FFFFF
            packed ^= np.roll(
                splitmix64(letters << 32 | word_idx, self.seed), position, axis=1
            )
        return (
            1 - 2 * np.unpackbits(packed.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with sorted languages and one unit-length prototype row per language."""

    profiler: Profiler
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Noise floor: a cosine similarity rarely reached by a text that shares no trigrams with a prototype."""
        return 3 / math.sqrt(self.profiler.dimensions)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([UNDETERMINED, *self.languages])
        label_idx = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _TEXTS_PER_BATCH):
            batch = texts.slice(start, _TEXTS_PER_BATCH)
            profiles = self.profiler.bundle(batch, np.arange(len(batch)), len(batch))
            norms = np.linalg.norm(profiles, axis=1)
            rows = np.flatnonzero(norms)
            cosines = (profiles[rows] @ self.prototypes.T / norms[rows, None]).round(9)
            label_idx[start + rows], scores[start + rows] = cosines.argmax(
                axis=1
            ) + 1, cosines.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_idx), scores.clip(0, 1)], ["lang", "score"]
        )


def fit_languages(
    docs: DataFrame,
    profiler: Profiler = Profiler(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit one prototype per language from all its texts, including duplicates.

    Each task emits one vector per language, so a dominant language does not become a hot key. Rows with a null
    language or no letters are ignored. Raises ValueError if there are more than ``MAX_LANGUAGES`` languages.
    """
    configure_session(docs.sparkSession)

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            encoded = batch["lang"].dictionary_encode()
            profiles = profiler.bundle(
                batch["text"],
                encoded.indices.to_numpy(),
                _validate_language_count(len(encoded.dictionary)),
            )
            for lang, profile in zip(
                encoded.dictionary.to_pylist(), profiles, strict=True
            ):
                sums[lang] += profile
            _validate_language_count(len(sums))
        for lang, profile in sums.items():
            if profile.any():
                yield pa.record_batch({"lang": [lang], "profile": [profile]})

    labelled = docs.select(
        col(text_col).cast("string").alias("text"),
        col(lang_col).cast("string").alias("lang"),
    )
    partial_sums = labelled.dropna().mapInArrow(
        sum_profiles_by_language, "lang string, profile array<double>"
    )
    totals = (
        partial_sums.select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    profile_array = sort_array(collect_list(struct("pos", "total")))["total"]
    table = (
        totals.groupBy("lang")
        .agg(profile_array.alias("profile"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    shape = (_validate_language_count(table.num_rows), profiler.dimensions)
    prototypes = table["profile"].combine_chunks().flatten().to_numpy().reshape(shape)
    unit_vectors = prototypes / np.maximum(
        np.linalg.norm(prototypes, axis=1, keepdims=True), 1
    )
    return LanguageModel(profiler, tuple(table["lang"].to_pylist()), unit_vectors)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add struct column ``output_col`` with each text's predicted ``lang`` and cosine ``score``, from 0 to 1.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Very long texts are processed in full, in bounded windows. An existing column
    of the same name is replaced; all other columns and all rows are preserved. Empty input produces empty output.
    """
    broadcast_model = configure_session(docs.sparkSession).sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return docs.withColumn(
        output_col, predict_udf.asNondeterministic()(col(text_col).cast("string"))
    )


def fit_score_thresholds(
    docs: DataFrame, model: LanguageModel, median_ratio: float = 1 / 3
) -> dict[tuple[str, int], float]:
    """Compute the score a text must exceed to be accepted, for each language and length bucket.

    Languages in the same script share trigrams, and scores grow with length. Each threshold is therefore
    ``median_ratio`` times the median score of texts in the bucket whose ``lang`` label and prediction both match the
    language. An empty bucket inherits the next shorter one's threshold. There are at most 32 thresholds per language.
    """
    predictions = identify_language(
        docs.select("text", col("lang").cast("string")), model
    )
    grouped_matches = predictions.filter(col("lang") == col("language.lang")).groupBy(
        "lang", _length_class("text")
    )
    # Rounding limits the number of distinct values the exact median must hold in memory.
    medians = grouped_matches.agg(F.median(F.round("language.score", 3))).collect()
    thresholds = {
        (lang, length_bucket): median_ratio * median
        for lang, length_bucket, median in medians
    }
    for lang in model.languages:
        for length_bucket in range(_LENGTH_CLASSES):
            thresholds.setdefault(
                (lang, length_bucket), thresholds.get((lang, length_bucket - 1), 0.0)
            )
    return thresholds


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    bars: Mapping[tuple[str, int], float] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` is in one of ``languages`` (default: any in the model), preserving all columns.

    Drops texts with no letters and texts that score no better than chance, such as those in another script. Unknown
    languages in a known script are rejected only by ``bars``, the thresholds from ``fit_score_thresholds``, which a
    closely related language may still pass. If the model has no languages, every text with letters is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(struct("*").alias("values")), model, "values.text"
    )
    is_allowed = col("language.lang").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = predictions.filter(
        is_allowed & (col("language.score") > model.chance_score)
    )
    if bars:
        rows = [(*key, threshold) for key, threshold in bars.items()]
        thresholds = broadcast(
            create_local_dataframe(
                docs.sparkSession, rows, "lang string, length int, bar double"
            )
        )
        with_length = predictions.select(
            "values", "language.*", _length_class("values.text").alias("length")
        )
        predictions = with_length.join(thresholds, ["lang", "length"], "left").filter(
            col("score") > coalesce("bar", lit(0.0))
        )
    return predictions.select("values.*")


def _length_class(text_col: str) -> Column:
    """Return a text's length bucket: floor(log2(word count + 1))."""
    return log2(regexp_count(col(text_col).cast("string"), lit(r"\p{L}+")) + 1).cast(
        "int"
    )


def _validate_language_count(num_languages: int) -> int:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"The language column has more than {MAX_LANGUAGES} values")
    return num_languages


def _trigrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk id and surrounding trigram id of each letter in a window, plus the distinct trigrams."""
    starts = chunk_offsets(codes)
    is_letter, char_map = _alphabet()
    chars = char_map.take(codes).astype(np.int64)
    chunk_ids = np.repeat(
        np.arange(-1, len(starts) - 1, dtype=np.int32), np.diff(starts, prepend=0)
    )
    has_letter = np.logical_or.reduceat(is_letter.take(codes), starts[:-1])
    centres = np.flatnonzero((chars != SPACE) & has_letter.take(chunk_ids))
    encoded = pa.array(
        (chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:]).take(centres - 1)
    ).dictionary_encode()
    return (
        chunk_ids.take(centres),
        encoded.indices.to_numpy(),
        encoded.dictionary.to_numpy(),
    )


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Return a letter mask and a lookup table that maps all code points except letters and marks to a space."""
    is_letter = unicode_category_mask("L")
    return is_letter, np.where(
        unicode_category_mask("L", "M"),
        np.arange(len(is_letter), dtype=np.int32),
        np.int32(SPACE),
    )
