import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from beckon.llm import bpe
from beckon.llm.queries import load_vocabulary, token_digests
from tests.support import get_query_plan, read_rows, collect_sorted_rows

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return make_reference_encoder(ranks).encode_ordinary


def test_token_digests_match_tiktoken(spark, medium_dir, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = token_digests(spark, medium_dir)
    documents = read_rows(medium_dir, "documents")
    assert collect_sorted_rows(result) == sorted(
        (row["doc_id"], *compute_digests(row["text"])) for row in documents
    )
    plan = get_query_plan(result, "simple")
    assert (
        plan.count("EvalPython") == plan.count("ids_and_bytes(") == 1
        and "Exchange" not in plan
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(
            st.sampled_from("aeht 'sl\n\t1.")
            | st.characters(exclude_categories=["Cn", "Cs"])
        )
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=30), min_size=3),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, texts):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    expected = list(map(make_reference_encoder(ranks).encode_ordinary, texts))
    assert bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_and_preserve_columns(
    frame, vocabulary, expected_ids
):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 20_001,
        "ab 漢字🙂\r\n" * 100_000,
        "same",
        "same",
    ]
    docs = frame(
        "doc_id long, text string, ids string, decoded int",
        *[(None, text, "x", 1) for text in texts],
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns
    expected = [
        (None, text, expected_ids(text or ""), (text or "").encode()) for text in texts
    ]
    assert [tuple(row.values()) for row in result.toArrow().to_pylist()] == expected
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).collect() == []


@pytest.mark.parametrize(
    ("max_words", "shared"),
    [(1, set()), (2, {b"zzyzx", b" qwfp"}), (3, {b"zzyzx", b" qwfp", b" xqjv"})],
)
def test_precomputes_most_common_words_without_changing_token_ids(
    spark, vocabulary, expected_ids, max_words, shared
):
    texts = ["zzyzx qwfp the"] * 3 + [
        f"zzyzx qwfp xqjv {'qz' * bpe.MAX_SHARED_WORD_BYTES}"
    ]
    docs = spark.range(4, numPartitions=4).select(lit(texts)[col("id")].alias("word"))
    precomputed = bpe.precompute_word_merges(docs, vocabulary, "word", max_words)
    assert (
        set(precomputed.known_words[len(vocabulary.known_words) :].to_pylist())
        == shared
    )
    assert precomputed.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_encodes_stream_in_single_pass(
    spark, frame, corpus, tmp_path, vocabulary, expected_ids
):
    corpus_dir = corpus(documents=frame("text string", ("zzyzx qwfp",)))
    doc_stream = spark.readStream.schema("text string").parquet(
        f"{corpus_dir}/documents.parquet"
    )
    writer = bpe.encode(doc_stream, vocabulary, max_words=0).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "ids"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "ids")).first().ids == expected_ids(
        "zzyzx qwfp"
    )


def test_unknown_ids_decode_to_null():
    ids = pa.array(
        [[104, 105], None, [], [104, None], [256], [-1]], pa.list_(pa.int32())
    )
    assert bpe.Vocabulary(SINGLE_BYTE_RANKS).decode(ids).to_pylist() == [
        b"hi",
        None,
        b"",
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})
