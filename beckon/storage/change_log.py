"""A log-structured table that a stream updates by appending each micro-batch's changes."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame

from beckon.session import create_local_dataframe
from beckon.storage.store import Store


class ChangeLog:
    """A merge-on-read table stored as a few parts, which ``merge_func`` combines from oldest to newest.

    Each batch writes only its changes, as a new part. Parts of similar size are then compacted, so the part
    count and write amplification both grow logarithmically with table size. New parts become visible only once
    a commit marker lists them. Commits alternate between two markers, so a crash always leaves one intact.
    """

    def __init__(
        self,
        store: Store,
        schema: str,
        merge_func: Callable[[Sequence[DataFrame]], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        self._store = store
        self._schema = schema
        self._merge = merge_func
        self._partition_by = partition_by
        markers = [store.read_json(f"_current_{slot}") for slot in (0, 1)]
        initial_state = {"version": 0, "batch": -1, "parts": [], "facts": {}}
        self._state = max(
            filter(None, markers),
            key=lambda marker: marker["version"],
            default=initial_state,
        )

    @property
    def facts(self) -> dict:
        """The metadata committed with the latest batch."""
        return self._state["facts"]

    def has_batch(self, batch_id: int) -> bool:
        return self._state["batch"] >= batch_id

    def read(self) -> DataFrame:
        return self._combined(self._state["parts"])

    def append(self, batch_id: int, changes_df: DataFrame, **metadata) -> None:
        """Commit a batch's changes. The batch must not have been committed already."""
        existing_parts = list(self._state["parts"])
        # Reuse the names of previously compacted parts, overwriting their obsolete data.
        used_names = {name for name, _ in existing_parts}
        free_names = (
            name for index in count() if (name := f"part_{index}") not in used_names
        )
        new_parts = [self._write(next(free_names), changes_df)]
        while existing_parts and existing_parts[-1][1] <= 2 * sum(
            row_count for _, row_count in new_parts
        ):
            new_parts.insert(0, existing_parts.pop())
        if len(new_parts) > 1:
            new_parts = [self._write(next(free_names), self._combined(new_parts))]
        version = self._state["version"] + 1
        self._state = {
            "version": version,
            "batch": batch_id,
            "parts": existing_parts + new_parts,
            "facts": metadata,
        }
        self._store.write_json(f"_current_{version % 2}", self._state)

    def _write(self, name: str, df: DataFrame) -> tuple[str, int]:
        return name, self._store.write(name, df, self._partition_by).count()

    def _combined(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        part_dfs = [self._store.read(name) for name, _ in parts] or [
            create_local_dataframe(self._store.spark, [], self._schema)
        ]
        return part_dfs[0] if len(part_dfs) == 1 else self._merge(part_dfs)
