"""Jobs for data profiling, data quality audits and baseline evaluation. Each returns a small table."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from beckon.features import history
from beckon.features.cold_start import with_segment
from beckon.features.embeddings import embedding_coverage
from beckon.features.outcomes import with_outcomes
from beckon.features.profile import with_member_and_question
from beckon.functions.fields import TOPIC_PREFIX
from beckon.functions.scalars import score_bucket, weekday
from beckon.operators.checks import DataCheckError
from beckon.operators.columns import stack_columns
from beckon.operators.joins import lookup_join
from beckon.operators.metrics import area_under_roc, error_metrics
from beckon.operators.profiling import cardinality, estimated_cardinality
from beckon.session import create_local_dataframe
from beckon.snapshots import (
    ACTIVITY_HISTORY_DAYS,
    ANSWER_HISTORY_DAYS,
    CONVERSION_HISTORY_DAYS,
    INVITE_HISTORY_DAYS,
    SNAPSHOTS,
    Snapshots,
    history_window,
    get_training_snapshot,
)
from beckon.sources.exports import read_export
from beckon.sources.schemas import (
    ANSWER_LIST_COLUMNS,
    QUESTION_LIST_COLUMNS,
    VECTOR_TABLES,
)
from beckon.sources.tables import Tables


def column_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct values and nulls in every raw column of members and questions."""
    return _profile_exports(spark, input_dir, ["members", "questions"], cardinality)


def column_cardinality_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts and count nulls in every raw column of the large invitation and answer logs."""
    return _profile_exports(
        spark, input_dir, ["invites", "answers"], estimated_cardinality
    )


def vector_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many topics, words or characters in each list column have no usable embedding."""
    tables = Tables(spark, input_dir)
    vectors = {prefix: tables.table(name) for name, prefix in VECTOR_TABLES.items()}
    members = tables.members.withColumnRenamed("interest_topics", "interests")
    sources = {
        "members": (members, {"followed": TOPIC_PREFIX, "interests": TOPIC_PREFIX}),
        "questions": (tables.questions, QUESTION_LIST_COLUMNS),
        "answers": (tables.answers, ANSWER_LIST_COLUMNS),
    }
    reports = [
        embedding_coverage(df, column, vectors[prefix]).select(
            lit(name).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for name, (df, column_prefixes) in sources.items()
        for column, prefix in column_prefixes.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def label_crosstab(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count accepted and declined invitations by gender, visit frequency, ``flag_a`` and reputation bucket."""
    tables = Tables(spark, input_dir)

    def build_feature_struct(
        feature: str, text: Column = lit(None), number: Column = lit(None)
    ) -> Column:
        values = text.cast("string").alias("text_value"), number.cast("double").alias(
            "number_value"
        )
        return struct(lit(feature).alias("feature"), *values)

    feature_structs = array(
        build_feature_struct("gender", text=col("gender")),
        build_feature_struct("visit_freq", text=col("visit_freq")),
        build_feature_struct("flag_a", number=col("flag_a")),
        build_feature_struct("score_bucket", number=score_bucket("score")),
    )
    member_counts = (
        tables.invites.groupBy("uid")
        .agg(*_label_counts())
        .join(tables.members, "uid", "left")
    )
    return (
        member_counts.select(inline(feature_structs), "accepted", "declined")
        .groupBy("feature", "text_value", "number_value")
        .agg(F.sum("accepted").alias("accepted"), F.sum("declined").alias("declined"))
    )


def weekday_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the counts and shares of accepted and declined invitations by weekday."""
    invites = Tables(spark, input_dir).invites.filter(col("day").isNotNull())
    counts = invites.groupBy(weekday("day").alias("weekday")).agg(*_label_counts())
    total_count = col("accepted") + col("declined")
    return counts.withColumns(
        {f"{name}_share": col(name) / total_count for name in ("accepted", "declined")}
    )


def label_answer_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count daily mismatches between labels and answers, where accepted should mean answered within 7 days."""
    tables = Tables(spark, input_dir)
    outcomes = with_outcomes(
        tables.invites.filter(col("day").isNotNull()), tables.answers
    )
    is_accepted = col("label") == 1
    is_answered = col("answered")
    return outcomes.groupBy("day").agg(
        count("*").alias("invitations"),
        count_if(is_accepted).alias("accepted"),
        count_if(is_accepted & ~is_answered).alias("accepted_unanswered"),
        count_if(~is_accepted & is_answered).alias("declined_answered"),
    )


def snapshot_audit(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Report the row count, accepted count and day range for each window of each snapshot.

    Raises ``DataCheckError`` if feature assembly changes these statistics for the targets.
    """
    tables = Tables(spark, input_dir)
    invites = tables.invites
    targets = tables.targets(snapshots)
    enriched = with_member_and_question(targets, tables.members, tables.questions)
    target_stages = {
        "targets": targets,
        "assembled": history.with_invite_history(enriched, invites, snapshots),
    }
    invite_stages = {
        "invite_history": history_window(
            invites, "day", snapshots, INVITE_HISTORY_DAYS
        ),
        "conversion_history": history_window(
            invites, "day", snapshots, CONVERSION_HISTORY_DAYS
        ),
    }
    answers = tables.answers.withColumns(
        {"day": col("a_day"), "label": lit(None).cast("int")}
    )
    answer_stages = {
        "answer_history": history.answer_history(
            answers, tables.questions, snapshots, ANSWER_HISTORY_DAYS
        ),
        "topic_history": history_window(
            answers, "a_day", snapshots, ACTIVITY_HISTORY_DAYS
        ),
    }
    stages = target_stages | invite_stages | answer_stages
    stage_dfs = [
        df.select("snapshot", lit(name).alias("stage"), "label", "day")
        for name, df in stages.items()
    ]
    stage_stats = (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("snapshot", "stage")
        .agg(count("*"), F.sum("label"), F.min("day"), F.max("day"))
    )
    report = {}
    for snapshot in snapshots:
        for stage in stages:
            has_labels = stage in invite_stages or (
                stage in target_stages and snapshot.labelled
            )
            report[snapshot.name, stage] = (0, 0 if has_labels else None, None, None)
    report |= {tuple(row[:2]): tuple(row[2:]) for row in stage_stats.collect()}
    for snapshot in snapshots:
        before = report[snapshot.name, "targets"]
        after = report[snapshot.name, "assembled"]
        if before != after:
            raise DataCheckError(
                f"Assembly changed the targets of {snapshot.name} from {before} to {after}"
            )
    schema = "snapshot string, stage string, row_count bigint, accepted bigint, first_day int, last_day int"
    return create_local_dataframe(
        spark, [key + values for key, values in report.items()], schema
    )


def roc_auc(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Compute the exact AUC of reputation and historical acceptance rates, overall and per cold-start segment."""
    tables = Tables(spark, input_dir)
    train_snapshots = [get_training_snapshot(snapshots)]
    train_df = history.with_invite_history(
        tables.targets(train_snapshots), tables.invites, train_snapshots
    )
    segmented = with_segment(train_df, tables.invites, train_snapshots)
    enriched = lookup_join(segmented, tables.members.select("uid", "score"), ["uid"])
    predictors = {
        "reputation": "score",
        "member_rate": "u_inv_mean",
        "question_rate": "q_inv_mean",
    }
    values = stack_columns(
        {name: col(column) for name, column in predictors.items()}, "predictor", "value"
    )
    scored = enriched.select(values, "segment", "label")
    with_overall_segment = scored.withColumn(
        "segment", explode(array(lit("all"), "segment"))
    )
    return area_under_roc(with_overall_segment, "value", ["predictor", "segment"])


def score_metrics(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Compute baseline error metrics on the training week, using historical acceptance rates as probabilities."""
    tables = Tables(spark, input_dir)
    train_snapshots = [get_training_snapshot(snapshots)]
    invite_history = history_window(
        tables.invites, "day", train_snapshots, INVITE_HISTORY_DAYS
    )
    overall_rate = lit(invite_history.agg(coalesce(avg("label"), lit(0.5))).first()[0])
    predictors = {
        "overall_rate": overall_rate,
        "member_rate": coalesce("u_inv_mean", overall_rate),
        "question_rate": coalesce("q_inv_mean", overall_rate),
    }
    scored = history.with_invite_history(
        tables.targets(train_snapshots), tables.invites, train_snapshots
    ).withColumns(predictors)
    metrics = [
        struct(lit(name).alias("predictor"), *error_metrics(name))
        for name in predictors
    ]
    return scored.agg(array(*metrics).alias("metrics")).select(inline("metrics"))


def _profile_exports(
    spark: SparkSession,
    input_dir: str,
    table_names: Sequence[str],
    profiler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = [
        profiler(read_export(spark, input_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in table_names
    ]
    return reduce(DataFrame.unionByName, reports)


def _label_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("accepted"),
        count_if(col("label") == 0).alias("declined"),
    ]
