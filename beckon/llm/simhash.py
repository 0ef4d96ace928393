"""Group near-duplicate texts by the Hamming distance between their SimHash fingerprints."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from beckon.llm.components import with_component_id
from beckon.llm.hamming import BITS, hamming_links
from beckon.llm.runtime import configure_session
from beckon.llm.texts import iter_text_bytes
from beckon.operators.joins import lookup_join
from beckon.operators.ranking import first_per_key
from beckon.storage.scratch import pin

HASH_SEED = 42

_CHUNK_BYTES = 1 << 16
_WHITE_SPACE = re.compile(rb"\s")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Two fingerprints share an edge if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    minimum id in the connected component. The search is exact. Fingerprints are deduplicated first, so exact
    duplicates never generate candidate pairs.

    Null and blank texts have fingerprint 0, which is matched like any other. Long texts are not truncated.
    Duplicate rows get the same result. Rows with a null id still form edges but never supply the component id, so
    a component with only such rows has a null id. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``simhash_groups``, with all its columns unchanged.

    The row with the smallest id is kept, with nulls last. Ties are broken by content hashes, and only one copy of
    a duplicate row is retained.
    """
    keys = list(_row_keys())
    first_row = F.min(struct(col("doc_id").isNull(), "doc_id", *keys)).alias("first")
    canonical = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(first_row)
        .select("first.*")
    )
    rows = docs.select(struct("*").alias("values"), "doc_id", "text").withColumns(
        _row_keys()
    )
    tiebreaker = xxhash64(col("values").withField("text", lit("")).cast("string"))
    deduplicated = first_per_key(
        rows.select("values", *keys, tiebreaker.alias("rest")), keys, ["rest"]
    )
    return deduplicated.join(canonical, keys, "left_semi").select("values.*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned SimHash of ``text``. A bit is set if more than half of the shingle hashes have it set.

    ASCII letters are lowercased and words are split on ASCII whitespace. A shingle is ``shingle_words`` consecutive
    words, or all words if there are fewer, joined by spaces. Shingles are weighted by frequency.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of ``text`` one chunk at a time to bound memory use."""
    start, words = 0, []
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = boundary.end() if boundary else len(text)
        if chunk_words := text[start:end].lower().split():
            words = words[max(0, len(words) - size + 1) :] + chunk_words
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(size)), strict=False),
            )
        start = end
    if 0 < len(words) < size:
        yield iter([b" ".join(words)])


def _row_keys() -> dict[str, Column]:
    """Return the join keys that identify a row. They are hashes, so they match even if the id or text is null."""
    return {"identity": xxhash64("doc_id"), "content": xxhash64("text")}


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    configure_session(docs.sparkSession)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.fromiter(
            (fingerprint(text, shingle_words) for text in iter_text_bytes(texts)),
            np.uint64,
        )
        return pa.array(fingerprints.view(np.int64))

    hash_cols = {**_row_keys(), "node": simhash(col("text").cast("string"))}
    rows = pin(docs.select("doc_id", "text").withColumns(hash_cols).drop("text"))
    nodes = pin(rows.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    components = with_component_id(
        nodes, hamming_links(nodes.select("node"), max_distance)
    )
    return lookup_join(rows, components.drop("first_id"), ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )
