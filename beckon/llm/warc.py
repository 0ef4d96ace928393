"""Read and write WARC web archives, with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    spark_partition_id,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from beckon.llm.runtime import configure_session
from beckon.llm.warc_source import RECORD_SCHEMA, WarcDataSource
from beckon.operators.joins import lookup_join
from beckon.storage import files
from beckon.storage.scratch import pin

PAGE_ID_FIELD = "warc-page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: Column | str | None = None,
    payloads: bool = True,
    **options
) -> DataFrame:
    """Read an archive, or all archives under a directory, into a DataFrame with ``RECORD_SCHEMA``.

    Conditions in ``predicate`` on the record type and other header columns are pushed down to the scan, which
    skips the content blocks of non-matching records, or all blocks if ``payloads`` is false. Fields without a
    dedicated column are stored in ``headers``, keyed by lowercase name. Missing fields are null. A directory
    with no archives gives an empty result, and a corrupt archive raises an error identifying the file.
    """
    reader = (
        _register_data_source(spark)
        .read.format("warc")
        .options(payloads=payloads, pushdown=True, **options)
    )
    records_df = reader.load(files.qualify_path(spark, path)).filter(
        lit(True) if predicate is None else predicate
    )
    # Block pushdown of downstream filters, so every scan of the result has the same pushed predicates.
    return records_df.filter(spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, path: str, **options) -> None:
    """Append ``records_df`` to a directory as WARC archives, ignoring columns not in ``RECORD_SCHEMA``."""
    spark = _register_data_source(records_df.sparkSession)
    output_df = records_df.select(
        *[name for name in RECORD_SCHEMA.names if name in records_df.columns]
    )
    output_df.write.format("warc").mode("append").save(
        files.qualify_path(spark, path), **options
    )


def page_records(
    pages_df: DataFrame, min_revisit_bytes: int = 0, date: datetime | None = None
) -> DataFrame:
    """Build a WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``). ``date`` defaults to now.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response,
    and the rest become revisit records that refer to it and have no payload. Smaller payloads are always
    responses. Grouping uses digests rather than payloads, and only duplicate digests are joined back to the pages.

    Null html becomes an empty payload, a null id or url omits that field, and null ids sort last. Record ids are
    row hashes and break ties between equal page ids; rows identical in all three columns produce identical
    records. Payloads are never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_df = pages_df.select("page_id", "url", payload.alias("payload")).withColumn(
        "sha1", sha1("payload")
    )
    row_hash = md5(to_json(struct("page_id", "url", "sha1")))
    record_id = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    hashed_df = hashed_df.withColumn("record_id", record_id)

    original = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "record_id", "url")
    )
    by_digest = hashed_df.filter(length("payload") >= min_revisit_bytes).groupBy("sha1")
    duplicates_df = by_digest.agg(
        original.alias("original"), count("*").alias("pages")
    ).filter(col("pages") > 1)

    timestamp = lit(
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    headers = {
        "WARC-Page-ID": col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, timestamp),
    }
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return lookup_join(hashed_df, pin(duplicates_df.drop("pages")), ["sha1"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        timestamp.alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), sha1_base32(col("sha1"))).alias("payload_digest"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(http_prefix), length("payload").cast("string")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def sha1_base32(digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the Base32 encoding used in WARC files."""
    groups = [
        lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)


def _register_data_source(spark: SparkSession) -> SparkSession:
    configure_session(spark).conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark
