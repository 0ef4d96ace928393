"""Point-in-time windows.

A snapshot has a cutoff day. Its features use only events up to that day, and its targets are the invitations
that follow. History rows are tagged with every snapshot they fall in and ``snapshot`` is added to the grouping
key, so a single scan of a log covers any number of cutoffs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, map_from_arrays, struct

# Window lengths in days. The target window starts after the cutoff; every other window ends on it.
TARGET_DAYS = 7
INVITE_HISTORY_DAYS = 23
CONVERSION_HISTORY_DAYS = 24
ANSWER_HISTORY_DAYS = 51
ACTIVITY_HISTORY_DAYS = 54
TRAILING_DAYS = (3, 7, 14)


@dataclass(frozen=True)
class Snapshot:
    """A named cutoff day.

    The targets of a labelled snapshot are the labelled invitations of the following week. The targets of an
    unlabelled snapshot are all invitations to be scored.
    """

    name: str
    cutoff: int
    labelled: bool = True


Snapshots = Sequence[Snapshot]


def make_train_eval_snapshots(
    train_cutoff: int, eval_cutoff: int
) -> tuple[Snapshot, Snapshot]:
    """Create a labelled snapshot for training and an unlabelled snapshot for scoring."""
    return Snapshot("train", train_cutoff), Snapshot(
        "eval", eval_cutoff, labelled=False
    )


SNAPSHOTS = make_train_eval_snapshots(3860, 3867)


def get_training_snapshot(snapshots: Snapshots) -> Snapshot:
    """Return the latest labelled snapshot."""
    return max(
        (s for s in snapshots if s.labelled), key=lambda snapshot: snapshot.cutoff
    )


def get_scoring_snapshot(snapshots: Snapshots) -> Snapshot:
    """Return the latest unlabelled snapshot."""
    return max(
        (s for s in snapshots if not s.labelled), key=lambda snapshot: snapshot.cutoff
    )


def snapshot_cutoff(snapshots: Snapshots) -> Column:
    """Return an expression that maps each row's ``snapshot`` to its cutoff day."""
    names = [snapshot.name for snapshot in snapshots]
    cutoffs = [snapshot.cutoff for snapshot in snapshots]
    return map_from_arrays(lit(names), lit(cutoffs))[col("snapshot")]


def snapshot_window(
    df: DataFrame,
    day_col: str,
    snapshots: Snapshots,
    start_offset: int | None,
    end_offset: int,
) -> DataFrame:
    """Emit each row once per snapshot whose window contains it, adding ``snapshot`` and ``cutoff``.

    Both offsets are inclusive and relative to the cutoff; a ``start_offset`` of None means no lower bound.
    The overall bounds are applied as literals first, to enable partition pruning on tables partitioned by day.
    """
    cutoffs = [snapshot.cutoff for snapshot in snapshots]
    in_overall_range = col(day_col) <= max(cutoffs) + end_offset
    in_window = col(day_col) <= col("cutoff") + end_offset
    if start_offset is not None:
        in_overall_range &= col(day_col) >= min(cutoffs) + start_offset
        in_window &= col(day_col) >= col("cutoff") + start_offset
    snapshot_structs = [
        struct(
            lit(snapshot.name).alias("snapshot"), lit(snapshot.cutoff).alias("cutoff")
        )
        for snapshot in snapshots
    ]
    return (
        df.filter(in_overall_range)
        .select(inline(array(*snapshot_structs)), "*")
        .filter(in_window)
    )


def history_window(
    df: DataFrame, day_col: str, snapshots: Snapshots, lookback_days: int | None
) -> DataFrame:
    """Return the rows in the lookback window ending on each cutoff. A lookback of None includes all history."""
    return snapshot_window(
        df, day_col, snapshots, None if lookback_days is None else 1 - lookback_days, 0
    )


def select_targets(
    labelled: DataFrame, unlabelled: DataFrame | None, snapshots: Snapshots
) -> DataFrame:
    """Return the target invitations for each snapshot, with ``snapshot`` as the first column."""
    target_dfs = [
        unlabelled.select(lit(s.name).alias("snapshot"), "*")
        for s in snapshots
        if not s.labelled
    ]
    if labelled_snapshots := [snapshot for snapshot in snapshots if snapshot.labelled]:
        target_dfs.append(
            snapshot_window(labelled, "day", labelled_snapshots, 1, TARGET_DAYS).drop(
                "cutoff"
            )
        )
    return reduce(DataFrame.unionByName, target_dfs)
