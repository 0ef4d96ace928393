"""Corpus pipeline: toxicity and language filtering, deduplication, source mixing and tokenisation.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but the last
preserve their input columns. Null ids, languages and sources, duplicate rows and extra columns are all
supported. Texts of any length are read in full, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from beckon.llm import bpe
from beckon.llm.language import fit_languages, fit_score_thresholds, filter_by_language
from beckon.llm.mixing import cycled_weights, mix_sources
from beckon.llm.queries import (
    SOURCE_WEIGHTS,
    corpus_toxicity_model,
    load_vocabulary,
    read_table,
)
from beckon.llm.simhash import drop_near_duplicates
from beckon.llm.toxicity import drop_toxic
from beckon.storage.scratch import checkpoint_result


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5 under a model of the corpus labels. Keep null and empty texts."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages declared in ``docs``.

    A text is unmatched if it scores at most a third of the typical score for its length in the closest language.
    A language closely related to a declared one may exceed this threshold and be kept.
    """
    model = fit_languages(docs)
    return filter_by_language(docs, model, bars=fit_score_thresholds(docs, model))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, dropping any exact duplicates of it."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Texts without words are dropped.

    A document appears once per time it is sampled, with its original id. For a partially sampled document,
    ``text`` holds the sampled portion and ``n_chars`` its length.
    """
    mixed = mix_sources(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), keep_rows=True
    ).documents()
    return mixed.withColumn("n_chars", length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, token count and a flag for whether they decode to the original."""
    encoded = bpe.round_trip(
        spark, bpe.precompute_word_merges(docs, load_vocabulary(spark)), col("text")
    )
    return docs.select(
        "doc_id", "lang", "source", "text", encoded.alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        "coded.ids",
        size("coded.ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
