"""Queries that apply each corpus operator to a full table and return a result that is easy to audit.

The input directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

import hashlib
import os
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
)

from beckon.llm import bpe
from beckon.llm.embedding_dedup import near_duplicate_vectors
from beckon.llm.language import fit_languages, identify_language
from beckon.llm.mixing import cycled_weights, mix_sources
from beckon.llm.sharding import assign_shards, stored_size
from beckon.llm.simhash import simhash_groups
from beckon.llm.top_k import quantise, top_k
from beckon.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from beckon.llm.warc import (
    PAGE_ID_FIELD,
    page_records,
    read_warc,
    sha1_base32,
    write_warc,
)
from beckon.operators.joins import lookup_join
from beckon.session import apply_tuning_defaults
from beckon.storage.scratch import pin, make_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return apply_tuning_defaults(spark).read.parquet(f"{input_dir}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Return a query's equivalent DuckDB SQL over views of the tables. Only queries expressible in SQL have one."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def top_inner_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50.

    Embeddings are quantised in steps of 1/256.
    """
    vectors = read_table(spark, input_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantise(col("embedding"), 256).alias("embedding")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges (cosine similarity >= 0.95), its group and whether it is retained."""
    return near_duplicate_vectors(read_table(spark, input_dir, "embeddings"), 0.95)


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, input_dir, "documents")
    tokenized = bpe.round_trip(
        spark,
        bpe.precompute_word_merges(docs, load_vocabulary(spark, tokenizer_dir)),
        col("text"),
    )
    digests_udf = arrow_udf(
        _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return docs.select("doc_id", digests_udf(tokenized).alias("digests")).select(
        "doc_id", "digests.*"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mixture, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, input_dir, "documents")
    return mix_sources(docs, cycled_weights(docs, SOURCE_WEIGHTS)).usage()


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, each covering a contiguous ``doc_id`` range."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, 16, col("size"), docs.columns).select(
        *docs.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a fifth of the documents are held out from training."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return score_toxicity(
        docs, corpus_toxicity_model(spark, input_dir), name="score"
    ).select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out when fitting the prototypes."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", "lang", _is_in_fold(2, 4).alias("held_out")
    )
    model = fit_languages(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def simhash_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = simhash_groups(
        read_table(spark, input_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's record metadata as read back."""
    archive_dir = archive_dir or make_scratch_folder(spark, "archives")
    write_warc(page_records(read_table(spark, input_dir, "pages")), archive_dir)

    def read_records(record_type: str, include_payloads: bool) -> DataFrame:
        records = read_warc(
            spark, archive_dir, col("record_type") == record_type, include_payloads
        )
        return records.withColumn("page_id", col("headers")[PAGE_ID_FIELD].cast("long"))

    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1_base32(col("sha1")),
    }
    columns = ["page_id", *payload_cols, "record_type"]
    responses = (
        read_records("response", True)
        .withColumn("sha1", sha1("payload"))
        .withColumns(payload_cols)
    )
    responses = pin(responses.select(*columns, "record_id"))
    originals = responses.select(
        "record_id", *payload_cols, col("page_id").alias("refers_to")
    ).distinct()
    revisits = read_records("revisit", False).select(
        "page_id", "record_type", col("refers_to").alias("record_id")
    )
    resolved = lookup_join(revisits, originals, ["record_id"])
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        *columns, "refers_to"
    )


def corpus_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``input_dir``, excluding held-out labels."""
    labels = read_table(spark, input_dir, "labels").filter(~_is_in_fold(0, 5))
    return fit_toxicity(read_table(spark, input_dir, "documents"), labels)


def load_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load BPE ranks from ``tokenizer_dir``, defaulting to the local path in the TOKENIZER_DIR environment variable."""
    vocab_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.Vocabulary.load(spark, f"{vocab_dir}/{RANK_FILE}")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row belongs to ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _digests(coded: pa.Array) -> pa.Array:
    token_ids, decoded = coded.flatten()
    columns = {
        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in token_ids
        ],
        "decoded_sha256": [
            hashlib.sha256(value.as_py()).hexdigest() for value in decoded
        ],
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
