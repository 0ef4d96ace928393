import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from beckon.llm.language import (
    Profiler,
    fit_languages,
    identify_language,
    filter_by_language,
)
from beckon.llm.queries import document_languages, read_table
from beckon.llm.texts import WINDOW_CHARS
from beckon.session import create_local_dataframe
from tests.llm.support import SYLLABLES, random_text
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(7)
    labelled_rows = [
        (random_text(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(30)
    ]
    return [
        *labelled_rows,
        (None, "null"),
        ("123", "digits"),
        (random_text(rng, 40), None),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_languages(create_local_dataframe(spark, examples, LABELLED_SCHEMA))


def test_profile_is_weighted_sum_of_bound_trigram_vectors():
    profiler = Profiler(512)

    def encode_trigram(trigram):
        return profiler.trigram_vectors(
            np.array([sum(ord(c) << 21 * (2 - n) for n, c in enumerate(trigram))])
        )[0]

    counts = Counter({" ab": 4, "ab ": 4, " é ": 1})
    expected = sum(
        round(count**0.5) * encode_trigram(trigram) for trigram, count in counts.items()
    )
    assert (
        profiler.bundle(pa.array(["Ab, ab ab-ab 7 É"]), np.array([0]), 1)[0] == expected
    ).all()
    assert (
        encode_trigram("abc") * encode_trigram("abd")
        == encode_trigram("xyc") * encode_trigram("xyd")
    ).all()
    assert abs(encode_trigram("abc") @ encode_trigram("cba")) < 0.2 * 512


def test_prototypes_are_independent_of_row_order_and_partitioning(
    frame, examples, model
):
    refitted = fit_languages(frame(LABELLED_SCHEMA, *examples[::-1]).repartition(3))
    assert refitted.languages == model.languages == tuple(SYLLABLES)
    assert (refitted.prototypes == model.prototypes).all()


def test_handles_edge_case_rows_and_reads_long_text_in_full(frame, model):
    rng = random.Random(8)
    padded_text = "1 " * WINDOW_CHARS + random_text(rng, 20, "cc")
    texts = [
        None,
        "",
        "12 !? ́",
        padded_text,
        *[random_text(rng, 8, "bb").upper()] * 2,
        "漢字仮名交じり文を書く",
    ]
    docs = frame(
        "doc_id long, text string, language int", *[(None, text, 1) for text in texts]
    )
    predictions = [
        tuple(row.language)
        for row in identify_language(docs, model).select("language").collect()
    ]
    assert predictions[:3] == [("und", 0.0)] * 3 and [
        lang for lang, _ in predictions[3:6]
    ] == ["cc", "bb", "bb"]
    assert (
        predictions[4] == predictions[5]
        and predictions[6][0] in SYLLABLES
        and 0 <= predictions[6][1] < model.chance_score
    )
    assert [tuple(row) for row in filter_by_language(docs, model).collect()] == [
        (None, t, 1) for t in texts[3:6]
    ]
    assert filter_by_language(docs, model, ["cc"]).count() == 1


def test_breaks_ties_by_language_order(frame):
    model = fit_languages(
        frame(LABELLED_SCHEMA, ("same words", "zz"), ("same words", "aa"))
    )
    assert model.predict(pa.array(["same words"])).to_pylist() == [
        {"lang": "aa", "score": 1.0}
    ]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(frame):
    model = fit_languages(frame(LABELLED_SCHEMA))
    docs = frame(LABELLED_SCHEMA, ("words", None), ("1", None))
    assert (
        collect_sorted_rows(identify_language(docs, model), "language.lang")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs, model), "text") == [("words",)]
    assert identify_language(docs.limit(0), model).collect() == []


def test_document_languages_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    result = document_languages(spark, medium_dir).join(docs, "doc_id").toPandas()
    assert result.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98
    assert len(result) == docs.count() and result.score.between(0, 1).all()
