"""Fit and score rows according to their split ``role``: ``fit``, ``valid``, ``score`` or ``dropped``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from beckon.models.training import Model
from beckon.models.trees import BoostingConfig, TreeDataset, TreeModel
from beckon.operators.sampling import split_labelled, in_downsample, with_split_roles
from beckon.storage.store import Store


class RoleBooster:
    """Trains boosted trees on ``fit`` rows with early stopping on ``valid`` rows. All models share one copy of both.

    ``declined_share`` is the probability that a declined row was kept by downsampling. Rows without a ``role`` get
    one from ``with_split_roles`` after binning. ``models`` is the number of models fitted concurrently.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        config: BoostingConfig,
        declined_share: float = 1.0,
        models: int = 1,
    ):
        is_fit_or_valid = col("role").isin("fit", "valid")
        roles_df = None
        if "role" in rows.columns:
            examples_df = rows.filter(is_fit_or_valid)
        else:
            examples_df = split_labelled(rows)[0].filter(in_downsample(declined_share))
            roles_df = (
                with_split_roles(rows.select("line_no", "label"), declined_share)
                .filter(is_fit_or_valid)
                .drop("label")
            )
        self.features = features
        self._examples = TreeDataset(examples_df, features, "role", models, roles_df)
        self._boosting = config
        self._declined_share = declined_share

    def fit(self, store: Store, features: Sequence[str] | None = None) -> TreeModel:
        """Load the model from ``store`` if present. Otherwise fit it on ``features`` (default: all) and save it."""

        def fit_model() -> TreeModel:
            model = self._examples.fit("valid", self._boosting, features)
            return replace(model, declined_share=self._declined_share)

        return TreeModel.load_or_fit(store, fit_model)


def split_fit_and_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter(col("role") == "fit"), rows.filter(col("role") == "valid")


def score_by_role(model: Model, rows: DataFrame) -> DataFrame:
    """Add ``probability``, which is null for dropped rows only."""
    return _mask_dropped_scores(model.score(rows))


def score_with_roles(
    model: Model, rows: DataFrame, negative_sample_rate: float
) -> DataFrame:
    """Like :func:`score_by_role`, but also assign roles. This is done after scoring to avoid shuffling features."""
    return _mask_dropped_scores(
        with_split_roles(model.score(rows), negative_sample_rate)
    )


def _mask_dropped_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "probability", when(col("role") != "dropped", col("probability"))
    )
