"""Jobs that pool topic and word embeddings and compute member-question similarity."""

from pyspark.sql import DataFrame, SparkSession

from beckon.features import embeddings
from beckon.features.stages import FeatureStages
from beckon.features.topics import filter_authored_answers
from beckon.operators.pooling import VectorTable
from beckon.snapshots import SNAPSHOTS, Snapshots
from beckon.sources.tables import Tables


def question_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pool the embeddings of each question's topics and title words."""
    tables = Tables(spark, input_dir)
    topic_vectors = VectorTable(tables.topic_vectors)
    word_vectors = VectorTable(tables.word_vectors)
    return embeddings.question_vectors(tables.questions, topic_vectors, word_vectors)


def user_interest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pool the embeddings of each member's followed topics and weighted interests."""
    tables = Tables(spark, input_dir)
    return embeddings.member_vectors(tables.members, VectorTable(tables.topic_vectors))


def user_answer_text_embeddings(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Compute the mean word embedding of each member's past answers."""
    tables = Tables(spark, input_dir)
    history = filter_authored_answers(tables.answers, snapshots)
    return embeddings.written_text_vectors(history, VectorTable(tables.word_vectors))


def pair_topic_cosine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write topic cosine similarities for each target.

    The question's topics are compared with the member's followed topics, interests and answered topics.
    """
    return FeatureStages(spark, input_dir, output_dir, snapshots).topic_cosines()


def pair_text_cosine(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Compute the cosine similarity of each target question's topics and title to the member's answer text."""
    tables = Tables(spark, input_dir)
    topic_vectors = VectorTable(tables.topic_vectors)
    word_vectors = VectorTable(tables.word_vectors)
    history = filter_authored_answers(tables.answers, snapshots)
    return embeddings.text_cosines(
        tables.targets(snapshots),
        tables.questions,
        history,
        topic_vectors,
        word_vectors,
    )
