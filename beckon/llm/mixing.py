"""Mix sources to target weights by sampling fixed-length blocks. No Python runs on the executors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from beckon.operators.joins import lookup_join
from beckon.operators.ranking import with_rank, with_exclusive_cumsum
from beckon.storage.scratch import pin

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_SHUFFLE_ROUNDS = 40


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for a mixture.

    ``share`` is the mixture size as a multiple of the corpus word count. No word is sampled more than
    ``max_epochs`` times.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "share must not be negative, and epochs, blocks and shards not empty"
            )


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. ``spans`` maps each shard slot to word ranges in ``stored``, keyed by ``row``."""

    stored: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its sampled word count (``taken``)."""
        sampled = self.spans.groupBy("row").agg(F.sum("words").alias("taken"))
        rows = (
            self.stored.select("row", "doc_id", "key", "size")
            .join(sampled, "row", "left")
            .fillna(0, "taken")
        )
        enriched = lookup_join(
            rows, self.sources.select("key", "source", "source_size", "target"), ["key"]
        )
        return enriched.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples any of its words. Requires ``keep_rows``.

        If a document crosses a block boundary and an epoch samples only part of it, the text contains only that part.
        """
        sorted_spans = sort_array(collect_list(struct("first_word", "words"))).alias(
            "runs"
        )
        samples = self.spans.groupBy("row", "epoch").agg(
            sorted_spans, F.sum("words").alias("taken")
        )
        full_text = col("values.text")
        text = when(col("taken") == col("size"), full_text).otherwise(
            array_join(_extract_spans(full_text, "runs"), " ")
        )
        rows = samples.join(self.stored.select("row", "size", "values"), "row")
        return rows.select(
            col("values").withField("text", text).alias("values")
        ).select("values.*")

    def blocks(self, separator: str = "\n\n") -> DataFrame:
        """Return the text and document ids for each ``shard`` and ``slot``. Requires ``keep_rows``."""
        span = struct("shard", "slot", "position", "first_word", "words")
        doc_spans = (
            self.spans.groupBy("row")
            .agg(collect_list(span).alias("runs"))
            .join(self.stored, "row")
        )
        texts = doc_spans.select(
            "doc_id",
            "source",
            "runs",
            _extract_spans(col("values.text"), "runs").alias("text"),
        )
        segments = texts.select("doc_id", "source", inline(arrays_zip("runs", "text")))
        sorted_segments = sort_array(
            collect_list(struct("runs.position", "doc_id", "text"))
        )
        return segments.groupBy("runs.shard", "runs.slot", "source").agg(
            F.sum("runs.words").alias("words"),
            sorted_segments["doc_id"].alias("doc_ids"),
            array_join(sorted_segments["text"], separator).alias("text"),
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    keep_rows: bool = False,
) -> Mixture:
    """Sample a mixture of ``docs`` (``doc_id``, ``source``, ``text``) using ``weights`` (``source``, ``weight``).

    1. Allocate the word budget to sources by weight. Whatever a source cannot supply within ``max_epochs`` is
       redistributed to the others, also by weight.
    2. Concatenate each source's documents in pseudorandom order and split them into indexed blocks.
    3. For each output shard, draw per-source block counts from a multinomial distribution.
    4. Map each source's draws to a new pseudorandom permutation of its block indices in every epoch, so blocks
       are sampled without replacement within an epoch. Join blocks to their slots by index.

    Every source meets its target to the nearest word. Only counts and indices are shuffled until text is
    requested, which requires ``keep_rows``. The result depends on the seed and the rows, not on partitioning.

    Words are delimited by ASCII whitespace, so null and blank texts have none and are never sampled. A long
    text spans multiple blocks. Null is a valid source or id, and duplicate rows are treated as separate
    documents. Sources without a positive weight are not sampled, and multiple weights for a source are summed.
    Other input columns never collide with internal ones. Empty input produces an empty mixture.
    """
    columns = [
        "doc_id",
        "source",
        _source_key(),
        word_count("text").alias("size"),
        xxhash64(lit(settings.seed), "doc_id", "text").alias("lot"),
        monotonically_increasing_id().alias("row"),
    ]
    stored = pin(
        docs.select(*columns, *([struct("*").alias("values")] if keep_rows else []))
    )
    sources = _compute_quotas(stored, weights, settings)
    slots = _fill_slots(_assign_draws_to_shards(sources, settings), sources, settings)

    block_start = col("block") * settings.block_words
    span_start = greatest("start", block_start)
    span_end = least(col("start") + col("size"), block_start + col("length"))
    spans = (
        _pack_documents(stored, settings)
        .join(slots, ["key", "block"])
        .select(
            "shard",
            "slot",
            "epoch",
            "row",
            (span_start - block_start).alias("position"),
            (span_start - col("start")).alias("first_word"),
            (span_end - span_start).alias("words"),
        )
    )
    return Mixture(stored, sources, spans.filter(col("words") > 0))


def word_count(text: str | Column) -> Column:
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in ``docs``, ordered by name with nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit([float(value) for value in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 .. size - 1 seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size without a lookup table.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        return when(
            xxhash64(key, round_num, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _compute_quotas(
    stored: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target`` word count, its rounded value (``wanted``) and its ``quota`` of blocks."""
    sizes = stored.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    positive_weights = weights.filter(col("weight") > 0)
    source_weights = positive_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = pin(sizes.join(source_weights, "key", "left").fillna(0.0, "weight"))

    weight = col("weight")
    capacity = col("source_size") * settings.max_epochs
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * scale
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        scale = (total_words * settings.share - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped

    size = "greatest(source_size, 1)"
    length = settings.block_words
    return (
        sources.withColumn("target", least(capacity, weight * scale))
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(source_size + {length - 1}) div {length}"))
        .withColumn(
            "quota",
            expr(
                f"wanted div {size} * blocks + (wanted % {size} + {length - 1}) div {length}"
            ),
        )
    )


def _assign_draws_to_shards(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each source's numbered draws to shards, with multinomial counts weighted by quota.

    Unconstrained sampling misses a quota by roughly its square root. Each source is therefore capped at its quota,
    and any shortfall after the last shard is hash-distributed across all shards.
    """
    quotas = sources.filter(col("quota") > 0).select("key", "quota")
    total_blocks, num_sources = quotas.agg(
        coalesce(F.sum("quota"), lit(0)), F.count("*")
    ).first()
    num_shards = max(1, math.ceil(total_blocks / settings.shard_blocks))

    # Each source covers a range of ``ticket`` values. Binning them turns the range join into an equi-join.
    bin_size = max(1, min(settings.shard_blocks, total_blocks // max(num_sources, 1)))
    bins = expr(
        f"sequence(first_ticket div {bin_size}, (first_ticket + quota - 1) div {bin_size})"
    )
    ranges = with_exclusive_cumsum(
        quotas, [], "key", "quota", "first_ticket"
    ).withColumn("strip", explode(bins))
    samples = sources.sparkSession.range(total_blocks).select(
        expr(f"id div {settings.shard_blocks}").alias("shard"),
        pmod(xxhash64(lit(settings.seed), "id"), lit(max(total_blocks, 1))).alias(
            "ticket"
        ),
    )
    candidates = samples.withColumn("strip", expr(f"ticket div {bin_size}")).join(
        ranges, "strip"
    )
    matched = candidates.filter(
        (col("ticket") - col("first_ticket")).between(0, col("quota") - 1)
    )
    counts = matched.groupBy("key", "quota", "shard").agg(F.count("*").alias("draws"))

    overflow_shard = quotas.select(
        "key", "quota", lit(num_shards).alias("shard"), col("quota").alias("draws")
    )
    offsets = with_exclusive_cumsum(
        counts.union(overflow_shard), ["key"], "shard", "draws", "before"
    )
    last_draw = least(col("before") + col("draws"), "quota") - 1
    draws = offsets.filter(col("before") <= last_draw).withColumn(
        "draw", explode(sequence("before", last_draw))
    )
    fallback_shard = pmod(xxhash64("key", "draw", lit(settings.seed)), lit(num_shards))
    shard = when(col("shard") < num_shards, col("shard")).otherwise(fallback_shard)
    return draws.select("key", "draw", shard.alias("shard"))


def _fill_slots(
    draws: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each draw a slot, an epoch, a block and the number of words to read from that block (``length``).

    A source's trailing partial block comes last in each epoch, and its final draw is truncated to the target.
    """
    index = col("draw") % col("blocks")
    length = settings.block_words
    full_blocks = expr(f"source_size div {length}")
    words_consumed = col("epoch") * col("source_size") + index * length
    slot_window = Window.partitionBy("shard").orderBy(
        xxhash64("order", "draw"), "key", "draw"
    )
    return (
        lookup_join(
            draws, sources.select("key", "source_size", "blocks", "wanted"), ["key"]
        )
        .withColumn("epoch", expr("draw div blocks"))
        .withColumn("order", xxhash64(lit(settings.seed), "key", "epoch"))
        .select(
            "key",
            "shard",
            (row_number().over(slot_window) - 1).alias("slot"),
            "epoch",
            when(index < full_blocks, permute_index(index, full_blocks, col("order")))
            .otherwise(index)
            .alias("block"),
            least(lit(length), col("wanted") - words_consumed).alias("length"),
        )
    )


def _pack_documents(stored: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each document's word offset within its source (``start``), with one row per ``block`` it overlaps."""
    non_empty = stored.filter(col("size") > 0).select(
        "key", "size", struct("lot", "row").alias("order")
    )
    offsets = with_exclusive_cumsum(non_empty, ["key"], "order", "size", "start")
    block_ids = expr(
        f"sequence(start div {settings.block_words}, (start + size - 1) div {settings.block_words})"
    )
    return offsets.select(
        "key", "order.row", "start", "size", explode(block_ids).alias("block")
    )


def _extract_spans(text: Column, spans_col: str) -> Column:
    """Extract the substring of ``text`` for each word span in ``spans_col``, preserving internal whitespace."""

    def extract_span(words: Column, span: Column) -> Column:
        start = span["first_word"].cast("int")
        count = span["words"].cast("int")
        last_word = regexp_extract(get(words, start + count - 1), _WORD_PATTERN, 0)
        return concat(array_join(F.slice(words, start + 1, count - 1), ""), last_word)

    # The one-element array binds the words to a lambda variable, so the text is split once rather than per span.
    wrapped_words = array(regexp_extract_all(text, lit(_WORD_AND_SPACE_PATTERN), 0))
    return transform(
        wrapped_words,
        lambda words: transform(spans_col, lambda span: extract_span(words, span)),
    )[0]
