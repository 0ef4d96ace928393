import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from beckon.llm.deobfuscation import deobfuscate_text
from beckon.llm.queries import read_table, toxicity_scores
from beckon.llm.texts import WINDOW_CHARS
from beckon.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from beckon.session import create_local_dataframe
from tests.support import auc, collect_sorted_rows

# All texts here, including the insults and their obfuscated forms, are synthetic test data.
NON_TOXIC_WORDS = (
    "you are a very good reader and this letter will tell about the river that passes our little town in "
    "summer when most people rest or study maps radio studios close to crash cupid riot idiom"
).split()
TOXIC_WORDS = ["idiot", "stupid", "loser", "trash"]


def random_sentence(rng, num_words=30):
    return " ".join(rng.choices(NON_TOXIC_WORDS, k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    clean = [random_sentence(rng) for _ in range(300)]
    toxic = [
        f"{random_sentence(rng, 9)} {TOXIC_WORDS[n % 4]} {random_sentence(rng, 9)}"
        for n in range(60)
    ]
    duplicates = [f"{random_sentence(rng)} zebra idiot"] * 40
    texts = list(enumerate(clean + toxic + duplicates))
    labels = [
        *((n, int(n >= len(clean))) for n, _ in texts),
        (None, 1),
        (0, None),
        (1, 0),
        (10**6, 1),
    ]
    docs = create_local_dataframe(
        spark, [*texts, (None, None), (2, clean[2])], "doc_id long, text string"
    )
    return fit_toxicity(
        docs, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("$TUP!D", "stupid"),
        ("l0s3r!!!", "loser"),
        ("7r@5h", "trash"),
        ("s t u p i d", "stupid"),
        ("l.o.s.e.r", "loser"),
        ("t - r - a - s - h", "trash"),
        ("a l o s e r", "a loser"),
        ("1 d 1 0 t", "idiot"),
        ("stu-pid", "stupid"),
        ("stu pid", "stupid"),
        ("looooser", "loser"),
        ("iiddiioott", "idiot"),
        ("id​iot", "idiot"),
        ("st*pid", "stupid"),
        ("l0000$3rrr", "loser"),
    ],
)
def test_obfuscated_words_are_restored_and_scored_as_toxic(model, disguised, plain):
    texts = pa.array([f"You are {disguised} this summer."])
    assert model.deobfuscator.restore_texts(texts).to_pylist() == [
        f"you are {plain} this summer"
    ]
    assert model.scores(texts)[0] > 0.5


def test_unobfuscated_words_are_preserved(model):
    texts = pa.array(
        [
            "A good letter (about 3 maps) will tell you: 1050 people, $40!",
            "the zebra will rest",
        ]
    )
    expected = ["a good letter about maps will tell you people", "the zebra will rest"]
    assert model.deobfuscator.restore_texts(texts).to_pylist() == expected
    assert model.scores(texts).max() < 0.05


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.text(st.sampled_from("idot10 .!$\0​") | st.characters(codec="utf-8"))
    )
)
def test_batch_results_match_single_row_results(model, texts):
    batch = pa.array(texts, pa.string())
    single_rows = [batch.slice(index, 1) for index in range(len(texts))]
    restore = model.deobfuscator.restore_texts
    assert restore(batch).to_pylist() == [
        restore(text)[0].as_py() for text in single_rows
    ]
    assert np.allclose(
        model.scores(batch), [model.scores(text)[0] for text in single_rows]
    )


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(frame, model):
    long_text = "the river passes " * (WINDOW_CHARS // 6)
    texts = [
        None,
        "",
        "...",
        long_text,
        "x" * (2 * WINDOW_CHARS),
        f"{long_text} 1d10t",
        "trash",
        "trash",
    ]
    docs = frame(
        "doc_id long, text string, toxicity string",
        *[(None, text, "own") for text in texts],
    )
    scores = score_toxicity(docs, model).select("toxicity").toPandas().toxicity
    assert (
        scores[:5].nunique() == 1
        and 0 < scores[0] < 0.05
        and scores[5:].between(0.5, 1).all()
    )
    assert [tuple(row) for row in drop_toxic(docs, model).collect()] == [
        (None, text, "own") for text in texts[:5]
    ]
    assert (
        deobfuscate_text(docs.limit(3), model.deobfuscator).toPandas().restored.tolist()
        == [""] * 3
    )


def test_stem_shared_with_clean_texts_is_scored_by_density(frame):
    rng = random.Random(3)

    def make_stem_text(count, gap_words):
        return " ".join(
            f"{random_sentence(rng, gap_words)} grumb{rng.choice(['le', 'ly', 'os', 'ag'])}"
            for _ in range(count)
        )

    clean = [random_sentence(rng, 100) for _ in range(300)] + [
        make_stem_text(1, 300) for _ in range(20)
    ]
    toxic = [make_stem_text(4, 25) for _ in range(40)] + [
        f"{random_sentence(rng, 100)} idiot" for _ in range(20)
    ]
    docs = frame("doc_id long, text string", *enumerate(clean + toxic))
    model = fit_toxicity(
        docs,
        docs.select("doc_id", (col("doc_id") >= len(clean)).cast("int").alias("toxic")),
    )

    long_text = make_stem_text(80, 1800)
    assert len(long_text) > 2 * WINDOW_CHARS
    assert model.scores(pa.array([long_text, make_stem_text(4, 1800)])).max() < 0.05
    dense_texts = [
        make_stem_text(4, 25),
        make_stem_text(3000, 25),
        f"{long_text} {make_stem_text(12, 25)} {long_text}",
        f"{long_text} idiot",
    ]
    assert model.scores(pa.array(dense_texts)).min() > 0.5


def test_empty_training_set_predicts_non_toxic(frame):
    docs = frame("doc_id long, text string")
    labels = frame("doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert (
        model.scores(pa.array(["idiot"]))[0] < 0.5
        and score_toxicity(docs, model).collect() == []
    )


def test_query_detects_held_out_toxic_documents_without_label_leakage(
    spark, medium_dir, corpus
):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    result = toxicity_scores(spark, medium_dir)
    labelled_df = result.join(labels, "doc_id").withColumn("label", col("toxic"))
    held_out = labelled_df.where("held_out").toPandas()
    assert (
        auc(held_out, "score") > 0.8
        and (held_out.predicted == held_out.label).mean() > 0.93
    )

    flipped_labels = labelled_df.select(
        "doc_id", when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    )
    data_dir = corpus(
        documents=docs.select("doc_id", "text"),
        labels=flipped_labels.toDF("doc_id", "toxic"),
    )
    assert np.allclose(
        collect_sorted_rows(toxicity_scores(spark, data_dir)),
        collect_sorted_rows(result),
    )
