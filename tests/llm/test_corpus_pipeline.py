import random
from collections import Counter

import pytest

from beckon.storage.scratch import pin
from corpus_pipeline import STAGES, filter_language, run
from tests.llm.support import DOCUMENTS_SCHEMA, random_text
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def count_doc_ids(docs):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))


def test_each_stage_drops_only_expected_rows(spark, frame, corpus):
    rng = random.Random(9)
    # Synthetic text with an arbitrary proportion of toxic documents.
    clean = [
        (n, random_text(rng, 60, "ab"[n % 2] * 2), "ab"[n % 2] * 2, "xyz"[n % 3])
        for n in range(240)
    ]
    long_text = random_text(rng, 20_000)
    clean += [(240, long_text, "aa", "x"), (None, random_text(rng, 60), None, None)]
    toxic = [
        (300 + n, f"{random_text(rng, 30)} idiot {random_text(rng, 30)}", "aa", "x")
        for n in range(30)
    ]
    obfuscated = [(400, f"{random_text(rng, 30)} 1d10t", "aa", "y")]
    unidentifiable = [
        (500, None, "aa", "x"),
        (501, "", None, None),
        (502, "12 34", "bb", "y"),
    ]
    duplicates = [
        clean[7],
        (600, clean[8][1].upper(), "aa", "y"),
        (601, f"{long_text} more", "aa", "z"),
    ]
    rows = [
        (*row, len(row[1] or ""), 1, 2, 3, 4)
        for row in clean + toxic + obfuscated + unidentifiable + duplicates
    ]
    docs = frame(
        f"{DOCUMENTS_SCHEMA}, toxicity int, language int, key int, values int", *rows
    )
    labels = frame(
        LABELS_SCHEMA, *[(row[0], int(row in toxic)) for row in clean + toxic]
    )
    corpus_dir = corpus(documents=docs, labels=labels)
    results = [docs]
    for _, stage in STAGES:
        results.append(pin(stage(spark, results[-1], corpus_dir)))

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    for before, after, expected_dropped in zip(
        results,
        results[1:],
        (toxic + obfuscated, unidentifiable, duplicates),
        strict=False,
    ):
        assert count_doc_ids(before) - count_doc_ids(after) == Counter(
            row[0] for row in expected_dropped
        )
    assert set(collect_sorted_rows(results[3])) == set(rows[: len(clean)])

    mixed, encoded = results[4:]
    word_counts = Counter()
    for source, text, n_chars in collect_sorted_rows(
        mixed, "source", "text", "n_chars"
    ):
        assert n_chars == len(text)
        word_counts[source] += len(text.split())
    remaining_budget = 241 * 60 + 20_000 - 180
    assert word_counts == pytest.approx(
        {
            "x": remaining_budget * 5 / 8,
            "y": remaining_budget * 2 / 8,
            "z": remaining_budget / 8,
            None: 180,
        },
        abs=0.5,
    )
    assert count_doc_ids(encoded) == count_doc_ids(mixed) and collect_sorted_rows(
        encoded.select("round_trip").distinct()
    ) == [(True,)]


def test_drops_undeclared_language_in_known_script(spark, frame):
    rng = random.Random(4)
    # Synthetic text, plus an undeclared synthetic language that shares two syllables with it.
    word_counts = (3, 40, 400)
    declared_rows = [
        (random_text(rng, num_words, lang), lang)
        for lang in ("aa", "bb")
        for num_words in word_counts
        for _ in range(15)
    ]
    syllables = "ka ten pol gui zo fy lu wex dja bo".split()
    undeclared_rows = [
        (" ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words)), lang)
        for num_words, lang in ((40, None), (400, "aa"), (400, "bb"), (4000, None))
    ]
    result = filter_language(
        spark, frame("text string, lang string", *declared_rows, *undeclared_rows), ""
    )
    assert Counter(collect_sorted_rows(result)) == Counter(declared_rows)


def test_empty_corpus_returns_no_rows(spark, frame, corpus):
    result = run(
        spark, corpus(documents=frame(DOCUMENTS_SCHEMA), labels=frame(LABELS_SCHEMA))
    )
    assert result.count() == 0 and "ids" in result.columns
