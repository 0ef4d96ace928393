import random

import pyarrow as pa
from pyspark.sql.functions import col, greatest, lit

from beckon.llm.components import connected_components, with_component_id
from beckon.llm.runtime import configure_session
from beckon.llm.tiles import cogroup_in_tiles
from tests.llm.support import least_reachable
from tests.support import collect_sorted_rows


def test_contracts_chains_stars_and_self_loops_over_multiple_iterations(frame):
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(900, n) for n in range(400, 700)]
    random_edges = [
        (rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)
    ]
    edges = [*chain_edges, *star_edges, *star_edges[:50], *random_edges, (950, 950)]
    nodes = range(-300, 1000)
    result = with_component_id(
        frame("node long, first_id long", *[(node, node) for node in nodes]),
        frame("a long, b long", *edges),
        links_per_task=60,
    )
    assert dict(collect_sorted_rows(result, "node", "component_id")) == least_reachable(
        nodes, edges
    )


def test_empty_edge_list_returns_no_components(frame):
    assert connected_components(frame("a long, b long")).count() == 0


def test_splits_skewed_cell_into_small_tiles_covering_each_pair_once(spark):
    df = (
        configure_session(spark)
        .range(900)
        .select(greatest(col("id") - 600, lit(0)).alias("cell"), "id")
    )
    df = df.withColumnRenamed("id", "node")

    def count_tile_rows(left: pa.Table, right: pa.Table) -> dict:
        return {"residents": [left.num_rows], "visitors": [right.num_rows]}

    tile_sizes = collect_sorted_rows(
        cogroup_in_tiles(
            df,
            df.filter("node < 800"),
            count_tile_rows,
            "residents long, visitors long",
            100,
        )
    )
    assert (
        sum(left_count * right_count for left_count, right_count in tile_sizes)
        == 601 * 601 + 199
    )
    assert max(map(max, tile_sizes)) < 130
