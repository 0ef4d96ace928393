"""Byte-level byte-pair encoding (BPE) and decoding, with merges applied to the distinct words of a corpus."""

import base64
import copy
import heapq
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, floor, log2

from beckon.llm.arrays import lengths_to_offsets, to_list_array
from beckon.llm.runtime import configure_session, release_memory
from beckon.llm.word_split import SPLIT_PATTERN, split_words
from beckon.storage import files
from beckon.storage.scratch import pin, scratch_scope

# These limits cap the broadcast word cache at 42 MB in the worst case of one token id per byte.
MAX_SHARED_WORDS = 250_000
MAX_SHARED_WORD_BYTES = 32

_WORDS_PER_TASK = 50_000
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens indexed by rank, plus the merge rank of every token pair that concatenates to another token.

    ``known_words`` and ``known_ids`` cache the token ids of words, so those words skip merging. Initially the
    cache contains only the tokens themselves.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must not have capturing groups")
        self.pattern = pattern
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # The id after the last token is a sentinel that separates words and never merges.
        self.boundary = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.boundary)), pa.binary()
        )
        self.known_words = self.tokens
        self.known_ids = to_list_array(
            np.arange(self.boundary, dtype=np.int32), np.ones(self.boundary, np.int64)
        )
        self.byte_ids = np.array(
            [*(ranks[bytes([value])] for value in range(256)), self.boundary], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([*(pair for pair, _ in merges), np.iinfo(np.int64).max])
        self._ranks = np.array([*(rank for _, rank in merges), _NO_MERGE], np.int32)
        self.byte_merges = self.merge_rank(self.byte_ids[:, None], self.byte_ids)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file from any path Spark can read. Each line holds a base64-encoded token and its rank."""
        text = files.read_text(spark, path)
        if text is None:
            raise FileNotFoundError(path)
        lines = (line.split() for line in text.splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def knowing(self, words: pa.Array, ids: pa.ListArray) -> "Vocabulary":
        """Return a copy with these words and their token ids added to the cache."""
        extended = copy.copy(self)
        extended.known_words = pa.concat_arrays(
            [self.known_words, words.cast(self.known_words.type)]
        )
        extended.known_ids = pa.concat_arrays(
            [self.known_ids, ids.cast(self.known_ids.type)]
        )
        return extended

    def merge_rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct word in the batch is looked up or merged only once."""
        words = split_words(texts, self.pattern)
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self.encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        release_memory()
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.boundary)
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids. Cache misses are merged together in one batch."""
        cache_indices = pc.index_in(words, self.known_words)
        is_cached = cache_indices.is_valid().to_numpy(zero_copy_only=False)
        cached_ids = self.known_ids.take(cache_indices.drop_null())
        merged_ids = _MergeIndex(self, words.filter(~is_cached)).run()
        indices = (
            np.where(
                is_cached, is_cached.cumsum(), len(cached_ids) + (~is_cached).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, merged_ids]).take(indices)


def precompute_word_merges(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    max_words: int = MAX_SHARED_WORDS,
) -> Vocabulary:
    """Encode the distinct words of a corpus once and return a vocabulary with their token ids cached.

    Word counts are pre-aggregated in each task before the shuffle, so frequent words do not become hot keys.
    The merges are then applied to evenly sized partitions of the word table. The cache holds the words that occur
    in the most batches, limited to ``max_words`` words of up to ``MAX_SHARED_WORD_BYTES`` each. Rarer and longer
    words go through the same merges in the batch that contains them, so the limits never affect the token ids.
    """
    spark = configure_session(docs.sparkSession)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)

    def extract_uncached_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(0), vocab_bc.value.pattern).values.unique()
            is_short = pc.less_equal(pc.binary_length(words), MAX_SHARED_WORD_BYTES)
            yield pa.record_batch(
                {
                    "word": words.filter(
                        pc.and_not(
                            is_short, pc.is_in(words, vocab_bc.value.known_words)
                        )
                    )
                }
            )
        release_memory()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array(
            [batch["word"].cast(pa.binary()) for batch in batches], pa.binary()
        ).combine_chunks()
        yield pa.record_batch(
            {"word": words, "ids": vocab_bc.value.encode_words(words)}
        )
        release_memory()

    occurrences = docs.select(col(text_col).cast("string")).mapInArrow(
        extract_uncached_words, "word binary"
    )
    # Bucket each word's batch count on a log scale, which leaves at most a few hundred distinct values.
    frequency_bucket = floor(8 * log2(count("*"))).alias("spread")
    with scratch_scope(spark):
        words = pin(occurrences.groupBy("word").agg(frequency_bucket))
        threshold, word_count = _find_spread_threshold(words, max_words)
        if not word_count:
            return vocabulary
        frequent_words = words.filter(col("spread") >= threshold).select("word")
        partitioned = frequent_words.repartition(
            math.ceil(word_count / _WORDS_PER_TASK)
        )
        table = partitioned.mapInArrow(
            encode_partition, "word binary, ids array<int>"
        ).toArrow()
    return vocabulary.knowing(
        table["word"].combine_chunks(), table["ids"].combine_chunks()
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "ids",
    max_words: int = MAX_SHARED_WORDS,
) -> DataFrame:
    """Add the token ids of each full text as ``output_col``, replacing any existing column of that name.

    The texts are read twice, first by ``precompute_word_merges``, and are never shuffled. ``max_words=0`` skips
    the first pass so that each batch merges its own words, which gives the same ids and is suitable for streaming.

    Null and empty texts produce no ids, and special token strings are treated as ordinary text. When merges of
    equal rank overlap, the leftmost is applied. Cost is roughly linear in word length, even for very long words.
    All rows and other columns are preserved, including nulls and duplicates, and empty input gives empty output.
    """
    if max_words:
        vocabulary = precompute_word_merges(docs, vocabulary, text_col, max_words)
    vocab_bc = configure_session(docs.sparkSession).sparkContext.broadcast(vocabulary)

    @arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return vocab_bc.value.encode(texts)

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses the ids.
    return docs.withColumn(
        output_col, token_ids.asNondeterministic()(col(text_col).cast("string"))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each id array as ``output_col``, replacing any existing column of that name.

    The result is binary, since a slice of a text's ids may end in the middle of a character. It is null if the
    array is null or contains a null or unknown id.
    """
    vocab_bc = configure_session(df.sparkSession).sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def token_bytes(ids: pa.Array) -> pa.Array:
        return vocab_bc.value.decode(ids)

    return df.withColumn(output_col, token_bytes(ids_col))


def round_trip(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Return a struct of the text's token ``ids`` and their ``decoded`` bytes, matching ``encode`` and ``decode``.

    Chaining those functions uses two Python workers per task, whereas this needs only one. Pass the vocabulary
    returned by ``precompute_word_merges``.
    """
    vocab_bc = configure_session(spark).sparkContext.broadcast(vocabulary)

    @arrow_udf("ids array<int>, decoded binary")
    def ids_and_bytes(texts: pa.Array) -> pa.Array:
        ids = vocab_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocab_bc.value.decode(ids)], ["ids", "decoded"]
        )

    return ids_and_bytes.asNondeterministic()(text.cast("string"))


def _find_spread_threshold(words: DataFrame, max_words: int) -> tuple[int | None, int]:
    """Return the lowest ``spread`` threshold that selects at most ``max_words`` words, and the number selected."""
    threshold, word_count = None, 0
    for frequency_bucket, bucket_size in sorted(
        words.groupBy("spread").count().collect(), reverse=True
    ):
        if word_count + bucket_size > max_words:
            break
        threshold = frequency_bucket
        word_count = word_count + bucket_size
    return threshold, word_count


class _MergeIndex:
    """A batch of words stored as one linked list of tokens, with an inverted index from merge rank to positions.

    ``merge[p]`` is the rank of the pair starting at position p. The index uses lazy deletion: entries remain
    after their pair is invalidated, and are detected as stale by checking that array.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        symbols = np.insert(word_bytes.astype(np.int16), offsets, 256)
        self.boundaries = offsets + np.arange(len(offsets))
        self.token = vocabulary.byte_ids[symbols]
        self.merge = np.append(
            vocabulary.byte_merges[symbols[:-1], symbols[1:]], np.int32(_NO_MERGE)
        )
        positions = np.arange(len(symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self._enter(positions)

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        for rank, positions in self._due():
            self._apply(rank, self._without_overlaps(positions))
        is_token = self.token != self.vocabulary.boundary
        return to_list_array(
            self.token[is_token],
            np.diff(is_token.cumsum(dtype=np.int32)[self.boundaries]),
        )

    def _due(self) -> Iterator[tuple[int, np.ndarray]]:
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.merge[positions] == rank])
            if len(positions):
                yield rank, positions

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run like ``aaaaa``, keep every other pair, starting with the leftmost."""
        overlaps_next = self.after[positions[:-1]] == positions[1:]
        if not overlaps_next.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps_next), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _apply(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs at ``positions`` and recompute merge ranks only for the neighbouring pairs."""
        pair_ends = self.after[positions]
        left = self.before[positions]
        right = self.after[pair_ends]
        left_token = self.token[left]
        adjacent = np.flatnonzero(left[1:] == pair_ends[:-1])
        left[adjacent + 1], left_token[adjacent + 1] = positions[adjacent], rank
        left_rank = self.vocabulary.merge_rank(left_token, rank)
        right_rank = self.vocabulary.merge_rank(rank, self.token[right])

        # With some rank files, a merge can create a lower-rank pair, which must be merged before the later positions.
        preempting = np.flatnonzero(np.minimum(left_rank, right_rank)[:-1] < rank)
        if len(preempting):
            deferred = np.concatenate(
                [positions[preempting[0] + 1 :], pair_ends[preempting[0] + 1 :]]
            )
            self._enter(deferred[self.merge[deferred] == rank])
            self._apply(rank, positions[: preempting[0] + 1])
            return

        self.token[positions], self.token[pair_ends] = rank, self.vocabulary.boundary
        self.after[positions], self.before[right] = right, positions
        self.merge[pair_ends], self.merge[positions] = _NO_MERGE, right_rank
        self.merge[left] = left_rank
        self._enter(
            np.concatenate(
                [left, np.delete(positions, adjacent) if len(adjacent) else positions]
            )
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Add the positions to the inverted index, keyed by merge rank."""
        positions = positions[self.merge[positions] != _NO_MERGE]
        if not len(positions):
            return
        positions = positions[self.merge[positions].argsort()]
        ranks = self.merge[positions]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=True
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:end])
