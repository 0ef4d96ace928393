"""Synthetic corpora and reference implementations for testing the corpus operators."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame

from beckon.llm.queries import sql_definition
from tests.support import assert_matches_sql, get_query_plan, run_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "aa": "ka to mi ra su ne ko ha ri ta".split(),
    "bb": "ver sch ung ein ach der ten ber auf ich".split(),
    "cc": "ло на ти ре ко ва ми ду се по".split(),
}


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def least_reachable(nodes: Iterable[Hashable], edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels


def assert_matches_definition(
    result: DataFrame, query_name: str, corpus_dir: str
) -> None:
    """Assert that ``result`` matches the named SQL definition in types and values, ignoring extra columns."""
    statement = sql_definition(query_name)
    assert_matches_sql(
        result.select(*run_sql(statement, corpus_dir).column_names),
        statement,
        corpus_dir,
    )


def assert_no_python_udfs(result: DataFrame) -> None:
    plan = get_query_plan(result, "simple")
    assert not any(
        node in plan for node in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan
