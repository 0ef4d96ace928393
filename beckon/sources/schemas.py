"""Fixed schemas for the eight raw exports, with fields in file order."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from beckon.functions.fields import CHAR_PREFIX, TOPIC_PREFIX, WORD_PREFIX

FLAGS = ("flag_a", "flag_b", "flag_c", "flag_d", "flag_e")
ANONYMOUS_CATEGORIES = ("cat_a", "cat_b", "cat_c", "cat_d", "cat_e")
CATEGORIES = ("gender", "visit_freq", *FLAGS, *ANONYMOUS_CATEGORIES)
UNUSED_MEMBER_FIELDS = (
    "keywords",
    "volume_grade",
    "heat_grade",
    "signup_type",
    "signup_platform",
)

ANSWER_FLAGS = (
    "is_excellent",
    "is_recommended",
    "is_roundtable",
    "has_image",
    "has_video",
)
REACTIONS = (
    "likes",
    "unlikes",
    "comments",
    "bookmarks",
    "thanks",
    "reports",
    "unhelpful",
    "downvotes",
)
ANSWER_METRICS = (*ANSWER_FLAGS, "word_count", *REACTIONS)

# The ID prefix used in each list column and each vector table.
QUESTION_LIST_COLUMNS = {
    "title_chars": CHAR_PREFIX,
    "title_words": WORD_PREFIX,
    "desc_chars": CHAR_PREFIX,
    "desc_words": WORD_PREFIX,
    "topics": TOPIC_PREFIX,
}
ANSWER_LIST_COLUMNS = {"body_chars": CHAR_PREFIX, "body_words": WORD_PREFIX}
VECTOR_TABLES = {
    "topic_vectors": TOPIC_PREFIX,
    "word_vectors": WORD_PREFIX,
    "char_vectors": CHAR_PREFIX,
}


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_TEXT, _INT = StringType(), IntegerType()
_INVITATION_FIELDS = _make_fields(LongType(), "line_no") + _make_fields(
    _TEXT, "qid", "uid", "invite_time"
)

# Text exports do not store line_no; it is derived from the position of the line.
RAW_SCHEMAS = {
    "invites": StructType(_INVITATION_FIELDS + _make_fields(_INT, "label")),
    "invites_eval": StructType(_INVITATION_FIELDS),
    "members": StructType(
        _make_fields(_TEXT, "uid", "gender", *UNUSED_MEMBER_FIELDS, "visit_freq")
        + _make_fields(_INT, *FLAGS)
        + _make_fields(_TEXT, *ANONYMOUS_CATEGORIES)
        + _make_fields(DoubleType(), "score")
        + _make_fields(_TEXT, "followed", "interests")
    ),
    "questions": StructType(
        _make_fields(_TEXT, "qid", "question_time", *QUESTION_LIST_COLUMNS)
    ),
    "answers": StructType(
        _make_fields(_TEXT, "aid", "qid", "uid", "answer_time", *ANSWER_LIST_COLUMNS)
        + _make_fields(_INT, *ANSWER_METRICS)
    ),
    **{
        table_name: StructType(_make_fields(_TEXT, "id", "embedding"))
        for table_name in VECTOR_TABLES
    },
}
