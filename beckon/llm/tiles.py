"""Bringing two sets of rows together by cell, in tiles of bounded size however crowded a cell is."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beckon.llm.runtime import release_memory
from beckon.operators.joins import lookup_join
from beckon.storage.scratch import pin

_SIDES = ("resident", "visitor")


def cogroup_in_tiles(
    residents: DataFrame,
    visitors: DataFrame,
    work: Callable[[pa.Table, pa.Table], dict],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Call ``work`` so that each visitor of a ``cell`` meets each of its residents in exactly one call.

    A side of a cell that has over ``tile_rows`` rows is cut into blocks by the hash of its ``node`` column,
    and each pair of blocks is a tile that any task may take. Pairs of rows exist only inside ``work``, which
    returns the columns of ``schema`` by name. Both inputs are read twice, so they should be cheap to read.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(resident_rows: pa.Table, visitor_rows: pa.Table) -> pa.Table:
        if not resident_rows.num_rows or not visitor_rows.num_rows:
            return arrow_schema.empty_table()
        result = pa.table(work(resident_rows, visitor_rows), arrow_schema)
        release_memory()
        return result

    crowded = _find_skewed_cells(residents, visitors, tile_rows)
    tile = ["cell", *(f"{side}_block" for side in _SIDES)]
    resident_tiles = _salt_and_replicate(
        residents, crowded, "resident", "visitor"
    ).groupBy(*tile)
    visitor_tiles = _salt_and_replicate(
        visitors, crowded, "visitor", "resident"
    ).groupBy(*tile)
    return resident_tiles.cogroup(visitor_tiles).applyInArrow(run, struct)


def _find_skewed_cells(
    residents: DataFrame, visitors: DataFrame, tile_rows: int
) -> DataFrame:
    """The cells that need several tiles, with the number of blocks on each side."""
    sides = residents.select("cell", lit("resident").alias("side")).union(
        visitors.select("cell", lit("visitor"))
    )
    blocks = [
        ceil(count_if(col("side") == side) / tile_rows).alias(f"{side}_blocks")
        for side in _SIDES
    ]
    return pin(
        sides.groupBy("cell")
        .agg(*blocks)
        .where(greatest("resident_blocks", "visitor_blocks") > 1)
    )


def _salt_and_replicate(
    rows: DataFrame, crowded: DataFrame, own: str, other: str
) -> DataFrame:
    """Put each row into one block of its own side, and repeat it for every block of the other."""
    own_blocks, other_blocks = (
        greatest(f"{side}_blocks", lit(1)) for side in (own, other)
    )
    return lookup_join(rows, crowded, ["cell"]).select(
        *[col(name).alias(name) for name in rows.columns],
        pmod(xxhash64("node"), own_blocks).alias(f"{own}_block"),
        explode(sequence(lit(0).cast("long"), other_blocks - 1)).alias(
            f"{other}_block"
        ),
    )
