"""Helpers for building test inputs, comparing results and simulating interrupted runs."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from beckon.sources.schemas import RAW_SCHEMAS
from beckon.storage import files


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result, ignoring order."""
    expected = run_sql(query, data_dir)
    types = {
        field.name: from_arrow_type(field.type).simpleString()
        for field in expected.schema
    }
    assert sorted(df.dtypes) == sorted(types.items())
    assert_same_rows(
        _to_tuples(df.toArrow().select(list(types))), _to_tuples(expected), list(types)
    )


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    column_names: Sequence[str] = (),
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if tuple(actual_row) != tuple(expected_row):
            columns = zip(
                column_names or range(len(expected_row)),
                actual_row,
                expected_row,
                strict=True,
            )
            differences = {
                name: (a, b) for name, a, b in columns if not _is_close(a, b)
            }
            assert (
                not differences
            ), f"in the row that starts {tuple(expected_row)[:4]}: {differences}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=_sort_key
    )


def write_export(
    data_dir: Path, name: str, rows: Sequence[dict], part: str | None = None
) -> None:
    """Write a raw table, or one of its part files. Missing fields are written as null."""
    path = data_dir / f"{name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[name])), path
    )


def write_exports(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all eight raw tables. Omitted tables are written with no rows."""
    for name in RAW_SCHEMAS:
        write_export(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_text_lines(output_dir: Path) -> list[str]:
    """Read the lines of the Spark part files in ``output_dir``, in file name order."""
    return [
        line
        for file in sorted(output_dir.glob("part-*"))
        for line in file.read_text("utf-8").splitlines()
    ]


def list_data_files(data_dir: str) -> set[Path]:
    """Recursively list the Parquet part files in ``data_dir``. File names are unique to each write."""
    return set(Path(data_dir).rglob("part-*.parquet"))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action`` in a local session."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def auc(predictions: pd.DataFrame, score_col: str = "probability") -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    ranks = predictions[score_col].rank()[predictions.label == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(predictions) - len(ranks))


def mean_log_loss(
    labels: Sequence[int], probabilities: Sequence[float] | float
) -> float:
    return -np.log(
        np.where(labels, probabilities, 1 - np.asarray(probabilities))
    ).mean()


def exact_logistic_fit(
    features: np.ndarray, labels: Sequence[int], l2_penalty: float
) -> np.ndarray:
    """Minimise mean log-loss plus an L2 penalty with Newton's method and return the fitted probabilities."""
    inputs = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [2 * l2_penalty] * features.shape[1])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        gradient = (
            inputs.T @ (probabilities - np.asarray(labels)) / len(inputs)
            + ridge @ weights
        )
        hessian = (
            inputs.T * (probabilities * (1 - probabilities)) @ inputs / len(inputs)
            + ridge
        )
        weights -= np.linalg.solve(hessian, gradient)
    return probabilities


@contextmanager
def stop_before_marking(name: str) -> Iterator[None]:
    """Inject and expect a failure between writing the data files of ``name`` and its completion marker."""
    write_text = files.write_text

    def write_or_raise(spark, path, text):
        if f"/{name}/" in path:
            raise InterruptedError(path)
        write_text(spark, path, text)

    with mock.patch.object(files, "write_text", write_or_raise), pytest.raises(
        InterruptedError
    ):
        yield


def remove_last_commit(output_dir: str) -> None:
    """Delete each stream's latest commit to simulate a failure between writing a batch and committing it."""
    commit_dirs = list(Path(output_dir).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (0,) if x is None else (1, round(x, 6) if isinstance(x, float) else x)
        for x in row
    )


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
