"""Detect each file's licence from its own notice or from the nearest licence file up the directory tree.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors. No Python runs on the executors.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from beckon.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    load_bundled_texts,
)
from beckon.operators.joins import lookup_join
from beckon.session import create_local_dataframe
from beckon.storage.scratch import pin

UNRECOGNISED = "NOASSERTION"

# A lowercased notice must contain one of these keywords. Multi-word keywords may span a line break.
LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "creative commons",
    "cc by",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|html|lesser|lib))?$"
)
_SENTENCE_END_PATTERN = r"[\r\n]+|(?<=\p{L}{2}[.!?]|\d\.)\s+"
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)*"
# Words that vary between notices for the same licence.
_STOP_WORDS = (
    "a",
    "an",
    "the",
    "this",
    "is",
    "are",
    "of",
    "under",
    "work",
    "file",
    "project",
)
_GRANT_VERB_PATTERN = (
    r"\b(licen[cs]ed|released|distributed|available|published)\b(?= under)"
)
# Sliding window sizes for candidate notices, in lines or sentences.
_NOTICE_LENGTHS = (1, 2, 3, 4, 6, 8, 12, 16)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    full_texts: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Return the id, path and detected ``license`` for each row of ``files`` (``doc_id``, ``path``, ``text``).

    Passages of several lengths that contain one of ``keywords`` on any line are compared with ``templates``,
    a sequence of (licence, text) pairs. Licence files (LICENSE, COPYING, etc.) are also compared in full with
    both ``templates`` and ``full_texts``, which defaults to the bundled texts of the same licences.
    The best match scoring at least ``min_similarity`` is used, but any licence grant takes precedence over a bare
    "all rights reserved". A file with no match inherits from the nearest enclosing directory with a licence file.

    ``origin`` is ``header``, ``license_file``, ``inherited``, or null if no licence is found. ``similarity`` is
    the cosine similarity of the match and ``license_path`` is the file it came from. An unmatched licence file is
    reported as ``NOASSERTION`` and overrides those in parent directories, since its terms are unknown. Ties are
    broken by licence, then path, in ascending order. Null and empty texts have no notice, and long texts are not
    truncated. Files with a null path do not inherit a licence. Duplicate rows get the same result, other columns
    are ignored, and empty input produces empty output.
    """
    path = col("path").cast("string")
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    segments = F.filter(
        split(regexp_replace(path, "[^/]*$", ""), "/"), lambda part: ~part.isin("", ".")
    )
    prepared = files.select(
        "doc_id",
        "path",
        "text",
        is_license_file.alias("grants"),
        segments.alias("folder"),
    )
    search_text = when(
        col("grants") | _has_keyword(lower("text"), keywords), lower("text")
    )
    prepared = prepared.withColumn("text", search_text).withColumn(
        "row", monotonically_increasing_id()
    )
    rows = pin(prepared).withColumn(
        "digest", md5(concat(col("grants").cast("string"), "text"))
    )

    # Most licence files are identical copies, so deduplicate the texts before searching.
    candidates = rows.filter(col("text").isNotNull())
    texts = candidates.groupBy("digest", "grants").agg(first("text").alias("text"))
    license_files = texts.filter("grants").select(
        "digest", col("text").alias("passage")
    )
    matches = _best_matches(
        _extract_passages(texts, keywords).unionByName(license_files),
        templates,
        min_similarity,
    )
    # Index full texts separately so their large vocabulary does not skew the term weights of notices.
    if full_texts := (
        load_bundled_texts(dict(templates)) if full_texts is None else full_texts
    ):
        matches = matches.unionByName(
            _best_matches(license_files, full_texts, min_similarity)
        )
    best_matches = matches.groupBy("digest").agg(F.min("match").alias("own"))
    direct_matches = lookup_join(
        candidates.select("row", "digest"), best_matches, ["digest"], "inner"
    ).drop("digest")
    matched = pin(rows.drop("text", "digest").join(direct_matches, "row", "left"))

    unknown = _match_struct(lit(UNRECOGNISED), lit(None).cast("double"))
    matched = matched.withColumn(
        "own", when(col("grants"), coalesce("own", unknown)).otherwise(col("own"))
    )
    match = coalesce("own", "nearest.own")
    is_direct = col("own").isNotNull()
    origin = (
        when(col("grants"), "license_file")
        .when(is_direct, "header")
        .when(match.isNotNull(), "inherited")
    )
    return lookup_join(matched, _nearest_license_files(matched), ["folder"]).select(
        "doc_id",
        "path",
        match["license"].alias("license"),
        origin.alias("origin"),
        (-match["distance"]).alias("similarity"),
        when(is_direct, col("path"))
        .otherwise(col("nearest.path"))
        .alias("license_path"),
    )


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether ``text`` contains a keyword, allowing punctuation or line breaks between its words.

    A cheap substring check rules out most texts before the regex runs.
    """

    def has_phrase(words: list[str]) -> Column:
        return text.contains(max(words, key=len)) & text.rlike(
            r"[^\p{L}\d]+".join(map(re.escape, words))
        )

    return reduce(
        lambda acc, keyword: acc | has_phrase(keyword.split(" ")), keywords, lit(False)
    )


def _extract_passages(texts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return a (``digest``, ``passage``) row for each sliding window of lines or sentences containing a keyword."""

    def index_if_keyword(line: Column, index: Column) -> Column:
        return when(
            _has_keyword(concat_ws(" ", line, get("lines", index + 1)), keywords), index
        )

    def window_starts(index: Column) -> Column:
        return sequence(greatest(index - col("length") + 1, lit(0)), index)

    lines = F.filter(
        split("text", _SENTENCE_END_PATTERN), lambda line: line.rlike(r"[\p{L}\d]")
    )
    candidates = (
        texts.select("digest", lines.alias("lines"))
        .withColumn(
            "places",
            F.filter(
                transform("lines", index_if_keyword), lambda index: index.isNotNull()
            ),
        )
        .withColumn("length", explode(lit(list(_NOTICE_LENGTHS))))
        .withColumn(
            "starts", array_distinct(flatten(transform("places", window_starts)))
        )
        .withColumn("start", explode("starts"))
        .select(
            "digest",
            array_join(F.slice("lines", col("start") + 1, col("length")), " ").alias(
                "passage"
            ),
        )
    )
    return candidates.filter(_has_keyword(col("passage"), keywords))


def _term_counts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` per ``passage``. A version number is one term."""
    cleaned = replace(
        regexp_replace("passage", _GRANT_VERB_PATTERN, "licensed"),
        lit("licence"),
        lit("license"),
    )
    terms = texts.select(
        *keys, explode(regexp_extract_all(cleaned, lit(_TERM_PATTERN), 0)).alias("term")
    )
    grouped = terms.filter(~col("term").isin(*_STOP_WORDS)).groupBy(*keys, "term")
    return grouped.agg((1 + log(count("*"))).alias("tf"))


def _template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with each term's ``idf`` and its L2-normalised TF-IDF weight in each template."""
    rows = [
        (template_id, spdx, text.lower())
        for template_id, (spdx, text) in enumerate(templates)
    ]
    texts = create_local_dataframe(
        spark, rows, "template int, license string, passage string"
    ).coalesce(1)
    idf = (
        log((1 + len(templates)) / (1 + count("*").over(Window.partitionBy("term"))))
        + 1
    )
    weight = col("tf") * col("idf")
    norm_weight = weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    weighted = (
        _term_counts(texts, ["template", "license"])
        .withColumn("idf", idf)
        .withColumn("unit", norm_weight)
    )
    postings = collect_list(struct("template", "license", "unit"))
    return weighted.groupBy("term", "idf").agg(postings.alias("postings"))


def _best_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return each passage's ``digest`` and best template ``match``. Duplicate passages are scored only once."""
    passages = passages.withColumn("key", md5("passage"))
    unique_passages = passages.groupBy("key").agg(first("passage").alias("passage"))
    index = _template_index(passages.sparkSession, templates)
    terms = _term_counts(unique_passages, ["key"]).join(
        broadcast(index), "term", "left"
    )
    weight = col("tf") * coalesce("idf", lit(math.log(1 + len(templates)) + 1))
    normalised = terms.withColumn(
        "share", weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("key")))
    )
    pairs = normalised.select("key", "share", inline("postings")).groupBy(
        "key", "template", "license"
    )
    scores = pairs.agg(
        F.round(F.sum(col("share") * col("unit")), 9).alias("similarity")
    )
    candidates = scores.filter(col("similarity") >= min_similarity)
    matches = candidates.groupBy("key").agg(
        F.min(_match_struct(col("license"), col("similarity"))).alias("match")
    )
    return lookup_join(
        passages.select("digest", "key"), matches, ["key"], "inner"
    ).drop("key")


def _match_struct(license: Column, similarity: Column) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    rank = (
        when(license == UNRECOGNISED, 2)
        .when(license == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    return struct(
        rank.alias("weakness"),
        (-similarity).alias("distance"),
        license.alias("license"),
    )


def _nearest_license_files(matched: DataFrame) -> DataFrame:
    """Return the best licence file in each distinct ``folder``, falling back to its nearest ancestor with one."""
    best_file = F.min(struct("own", "path")).alias("file")
    license_files = (
        matched.filter("grants").groupBy(col("folder").alias("ancestor")).agg(best_file)
    )
    depths = explode(sequence(lit(0), size("folder"))).alias("depth")
    folders = matched.select("folder").dropna().distinct().select("folder", depths)
    ancestors = folders.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    candidates = lookup_join(ancestors, license_files, ["ancestor"], "inner")
    return candidates.groupBy("folder").agg(max_by("file", "depth").alias("nearest"))
