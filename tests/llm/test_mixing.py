import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, transform

from beckon.llm.mixing import MixSettings, cycled_weights, mix_sources, permute_index
from beckon.llm.queries import source_mix
from tests.llm.support import assert_no_python_udfs
from tests.support import read_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes, weights, max_epochs=3):
    """Compute per-source word targets by capping sources at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(usage, documents):
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in documents:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)},
    )
    assert len(usage) == len(documents)
    for row in usage:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        epochs = round(row.target) / max(row.source_size, 1)
        assert int(epochs) * row.size <= row.taken <= min(3, np.ceil(epochs)) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_source_mix_meets_targets_without_python_udfs(spark, medium_dir):
    result = source_mix(spark, medium_dir)
    documents = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_rows(medium_dir, "documents")
    ]
    assert_meets_targets(result.collect(), documents)
    assert_no_python_udfs(result)


def test_mix_is_independent_of_row_order_with_edge_cases_and_capped_sources(
    frame, many_partitions
):
    documents = [
        *[(n, "big", "w " * (n % 40)) for n in range(200)],
        (200, "Small", "one\ttwo\x0bthree\xa0still"),
        (201, "", "w " * 700),
        (202, None, "w " * 30_000),
        (203, "é", "w " * 2500),
        (204, "blank", None),
        (None, "big", "no id"),
        *[(205, "big", "said twice")] * 2,
    ]

    def collect_usage(rows):
        docs = frame(
            f"{DOCUMENTS_SCHEMA}, size int, key int, row int",
            *[(*row, 1, 2, 3) for row in rows],
        )
        return (
            mix_sources(
                docs, cycled_weights(docs, (5, 2, 1)), MixSettings(block_words=16)
            )
            .usage()
            .collect()
        )

    baseline = collect_usage(documents)
    assert_meets_targets(baseline, documents)
    assert Counter(baseline) == Counter(collect_usage(documents[::-1]))


def test_blocks_and_documents_contain_exactly_the_sampled_words(frame):
    rng = random.Random(3)
    documents = [
        (
            n,
            "ab"[n % 5 == 0],
            "\n".join(f"{n}.{position}" for position in range(rng.randrange(60))),
        )
        for n in range(600)
    ]
    settings = MixSettings(block_words=8, shard_blocks=50)
    mixture = mix_sources(
        frame(DOCUMENTS_SCHEMA, *documents),
        frame(WEIGHTS_SCHEMA, ("a", 1.0), ("b", 1.0)),
        settings,
        True,
    )
    blocks = mixture.blocks().collect()
    mixed_docs = mixture.documents()
    assert_no_python_udfs(mixed_docs)
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(
        word
        for (text,) in collect_sorted_rows(mixed_docs, "text")
        for word in text.split()
    )
    words_per_doc = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(mixture.usage(), "doc_id", "taken"))
    )
    assert {
        count for word, count in word_counts.items() if int(word.split(".")[0]) % 5 == 0
    } == {2, 3}
    assert all(block.words == len(block.text.split()) for block in blocks)
    assert sum(block.words != 8 for block in blocks) <= 4

    shards = defaultdict(list)
    for block in blocks:
        shards[block.shard].append(block)
    assert all(
        sorted(block.slot for block in shard_blocks) == list(range(len(shard_blocks)))
        for shard_blocks in shards.values()
    )
    counts = [
        sum(block.source == "a" for block in shards[shard])
        for shard in range(len(shards) - 3)
    ]
    assert np.mean(counts) == pytest.approx(25, abs=2) and np.var(
        counts
    ) == pytest.approx(12.5, rel=0.6)


def test_skips_unweighted_sources_and_handles_empty_input(frame):
    docs = frame(DOCUMENTS_SCHEMA, (1, "a", "x y"), (2, "b", "x " * 20), (3, "c", "x"))
    weights = frame(WEIGHTS_SCHEMA, ("a", 1.0), ("b", None), ("unused", 9.0))
    assert collect_sorted_rows(
        mix_sources(docs, weights).usage(), "doc_id", "taken"
    ) == [(1, 6), (2, 0), (3, 0)]
    assert mix_sources(docs.limit(0), weights).usage().count() == 0


def test_permute_index_is_bijective_and_key_dependent(spark):
    cases = spark.range(2).select(
        col("id").alias("key"), explode(lit([1, 2, 7, 1000])).alias("size")
    )
    permuted_indices = transform(
        sequence(lit(0), col("size") - 1),
        lambda n: permute_index(n, col("size"), col("key")),
    )
    permutations = {
        (key, size): indices
        for key, size, indices in cases.select("*", permuted_indices).collect()
    }
    assert all(
        sorted(indices) == list(range(size))
        for (_, size), indices in permutations.items()
    )
    correlations = np.corrcoef(
        [
            permutations[0, 1000],
            permutations[1, 1000],
            np.roll(permutations[0, 1000], 1),
            range(1000),
        ]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.12
