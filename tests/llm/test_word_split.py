import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from beckon.llm.word_split import SPLIT_PATTERN, split_words

PIECES = st.sampled_from(
    [*"'' strevmldS1.\n\t\x1c\x85\xa0\u3000é漢🙂", "'re", "'ve", "'ll", "  "]
)
TEXTS = st.lists(PIECES | st.characters(exclude_categories=["Cs"]), max_size=30).map(
    "".join
)


@settings(deadline=None, max_examples=600)
@given(
    st.lists(TEXTS | st.lists(PIECES, max_size=30).map("".join) | st.none(), max_size=6)
)
@example(["it'", "s ", "we'r", "e", "", "'", "'l", "l'"])
def test_split_words_matches_regex_reference(texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text or "")]
        for text in texts
    ]
    assert split_words(pa.array(texts, pa.string())).to_pylist() == expected


def test_split_words_supports_custom_pattern():
    assert split_words(pa.array(["12345 é", None]), r"\d{1,3}|\D+").to_pylist() == [
        [b"123", b"45", " é".encode()],
        [],
    ]
