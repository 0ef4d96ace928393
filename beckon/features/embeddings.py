"""Member and question embeddings pooled from topic and word vectors, and their cosine similarities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    when,
)

from beckon.features.entities import MEMBER_KEYS, PAIR_KEYS
from beckon.functions.arrays import explode_items
from beckon.functions.stats import total
from beckon.functions.vectors import dot
from beckon.operators.joins import lookup_join, join_tables, semi_join
from beckon.operators.pooling import PoolingSpec, VectorTable

# Topic lists up to this length are smaller than their pooled vector and cheap to re-pool for every pair.
_SHORT_LIST_LENGTH = 64


def question_vectors(
    questions: DataFrame, topics: VectorTable, words: VectorTable
) -> DataFrame:
    """Mean-, sum- and max-pool each question's distinct topic vectors, and mean-pool its title word vectors."""
    topic_specs = {
        f"topic_{mode}": PoolingSpec(array_distinct("topics"), mode)
        for mode in ("mean", "sum", "max")
    }
    pooled = topics.with_pooled(questions, ["qid"], topic_specs)
    return words.with_pooled(
        pooled, ["qid"], {"title_mean": PoolingSpec("title_words")}
    ).select("qid", *topic_specs, "title_mean")


def member_vectors(members: DataFrame, topics: VectorTable) -> DataFrame:
    """Mean-pool each member's distinct followed topics, and their interest topics with and without weights."""
    specs = {
        "followed_mean": PoolingSpec(array_distinct("followed")),
        "interest_mean": PoolingSpec("interest_topics"),
        "interest_weighted": PoolingSpec("interest_topics", weights="interest_weights"),
    }
    return topics.with_pooled(members, ["uid"], specs).select("uid", *specs)


def written_text_vectors(history: DataFrame, words: VectorTable) -> DataFrame:
    """Mean-pool the vectors of all words in each member's historical answers, per snapshot."""
    pooled = words.pool_groups(
        history, MEMBER_KEYS, "text_mean", PoolingSpec("body_words")
    )
    return pooled.withColumnRenamed("total_weight", "words_used")


def normalised_topic_pool(topics: str | Column) -> PoolingSpec:
    """Return a spec that pools a topic set into a unit vector. Sorting gives equal sets bit-identical vectors."""
    return PoolingSpec(sort_array(array_distinct(topics)), "direction")


def topic_cosines(
    targets: DataFrame,
    members: DataFrame,
    questions: DataFrame,
    member_topics: DataFrame,
    topics: VectorTable,
) -> DataFrame:
    """Compute cosine similarities of each pair's question topics to its followed, interest and answered topics."""
    # Member-topic edges are distinct, so the collected list is bounded by the topic vocabulary size.
    answered_topics = member_topics.groupBy(*MEMBER_KEYS).agg(
        collect_list("topic").alias("answered")
    )
    topic_lists = join_tables(
        [targets.select(*MEMBER_KEYS).distinct(), answered_topics, members],
        MEMBER_KEYS,
        "left",
    )
    topic_cols = {
        "followed": "followed",
        "interest": "interest_topics",
        "answered": "answered",
    }
    pre_join_specs = {}
    post_join_specs = {}
    short_lists = {}
    for name, column in topic_cols.items():
        if topics.is_broadcast:
            is_short = size(column) <= _SHORT_LIST_LENGTH
            short_lists[column], post_join_specs[f"of_{name}"] = when(
                is_short, col(column)
            ), (topics, normalised_topic_pool(column))
            column = when(~is_short, col(column))
        pre_join_specs[f"of_{name}"] = normalised_topic_pool(column)
    pooled_members = topics.with_pooled(
        topic_lists, MEMBER_KEYS, pre_join_specs
    ).withColumns(short_lists)
    cosines = {f"cos_{name}": ("asked", f"of_{name}") for name in topic_cols}
    return _pair_cosines(
        targets,
        questions,
        {"asked": (topics, normalised_topic_pool("topics"))},
        pooled_members,
        cosines,
        post_join_specs,
    )


def text_cosines(
    targets: DataFrame,
    questions: DataFrame,
    history: DataFrame,
    topics: VectorTable,
    words: VectorTable,
) -> DataFrame:
    """Compute cosine similarities of each target question's topics and title to the member's text in ``history``."""
    question_specs = {
        "of_topics": (topics, normalised_topic_pool("topics")),
        "of_title": (words, PoolingSpec("title_words", "direction")),
    }
    target_history = semi_join(
        history.select(*MEMBER_KEYS, "body_words"), targets, MEMBER_KEYS
    )
    text_vectors = words.pool_groups(
        target_history, MEMBER_KEYS, "written", PoolingSpec("body_words", "direction")
    )
    cosines = {f"cos_{name}": (f"of_{name}", "written") for name in ("topics", "title")}
    return _pair_cosines(targets, questions, question_specs, text_vectors, cosines)


def embedding_coverage(df: DataFrame, column: str, vectors: DataFrame) -> DataFrame:
    """Return one row with an array column's total and distinct item counts, overall and for items with no vector."""
    item_counts = df.select(explode_items(column).alias("id")).groupBy("id").count()
    missing_count = when(col("usable").isNull(), col("count"))
    return item_counts.join(
        vectors.select("id", lit(True).alias("usable")), "id", "left"
    ).agg(
        total("count").alias("item_count"),
        count("*").alias("distinct_items"),
        total(missing_count).alias("missing_count"),
        count(missing_count).alias("distinct_missing"),
    )


def _pair_cosines(
    targets: DataFrame,
    questions: DataFrame,
    question_specs: Mapping[str, tuple[VectorTable, PoolingSpec]],
    members: DataFrame,
    cosines: Mapping[str, tuple[str, str]],
    member_specs: Mapping[str, tuple[VectorTable, PoolingSpec]] | None = None,
) -> DataFrame:
    """Compute dot products between the pooled question and member vectors of each distinct pair.

    A question's id lists are much smaller than its vectors. When the vector tables are broadcast, the lists are
    shuffled instead and pooled after the member join, which is the final shuffle. ``member_specs`` defines the
    member vectors that are also deferred and filled in from id lists after that join.
    """

    def with_question_vectors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        for name, (table, spec) in question_specs.items():
            df = table.with_pooled(df, keys, {name: spec})
        return df

    pairs = targets.select(*PAIR_KEYS).distinct()
    id_lists = questions.select("qid", "topics", "title_words")
    defer_pooling = all(table.is_broadcast for table, _ in question_specs.values())
    question_df = (
        id_lists
        if defer_pooling
        else with_question_vectors(semi_join(id_lists, targets, ["qid"]), ["qid"])
    )
    # Spark estimates an array's size as a single element, so force sort-merge joins to prevent an auto-broadcast.
    joined = lookup_join(
        lookup_join(pairs, question_df.hint("merge"), ["qid"]),
        members.hint("merge"),
        MEMBER_KEYS,
    )
    joined = with_question_vectors(joined, PAIR_KEYS) if defer_pooling else joined
    for name, (table, spec) in (member_specs or {}).items():
        joined = table.with_pooled(joined, PAIR_KEYS, {"_late": spec}).withColumn(
            name, coalesce(name, "_late")
        )
    return joined.select(
        *PAIR_KEYS,
        *[dot(*vector_cols).alias(name) for name, vector_cols in cosines.items()],
    )
