"""Gradient-boosted trees trained with log-loss."""

import logging
import math
import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, col, explode, expr, lit

from beckon.functions.scalars import draw
from beckon.models.epochs import sigmoid
from beckon.models.forest import MISSING, Forest, Tree, bin_edges
from beckon.models.histograms import (
    BinnedRows,
    feature_vector,
    mean_losses,
    checkpoint_blocks,
    with_bins,
)
from beckon.models.splits import fit_leaves, grow_tree_structures
from beckon.models.training import training_set
from beckon.operators.columns import select_columns
from beckon.operators.sampling import SEED, in_holdout
from beckon.session import map_concurrently
from beckon.storage.library import ship_library
from beckon.storage.store import Store

log = logging.getLogger(__name__)

_MIN_ROWS_PER_TASK = 50_000
# Concurrently fitted models already saturate the cores, so each uses larger tasks to reduce overhead.
_MIN_ROWS_FOR_CONCURRENCY = 120_000
_EARLY_STOPPING_FRACTION = 0.15
# As in MLlib, bin edges come from a sample of about this many rows. Splits and leaves are fitted on all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
# Also as in MLlib, a leaf adds this factor * learning rate * mean residual to the log-odds.
_STEP_PER_RATE = 8
# Maximum number of rounds that share passes over the data, and maximum total leaf count of their trees.
_SHARED_ROUNDS, _SHARED_LEAVES = 10, 1024
# Rows are buffered for scoring until they reach this count or their bins reach this size in bytes.
_SCORED_ROWS, _SCORED_BYTES = 100_000, 16_000_000


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting.

    Training stops after ``patience`` consecutive rounds without improvement in validation loss, or at
    ``max_rounds``. The model keeps the trees up to the round with the lowest validation loss.
    """

    rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 50
    max_rounds: int = 2_000
    patience: int = 20


# Profile feature models train on the full log rather than one week, so they are allowed more rounds.
PROFILE_BOOSTING_CONFIG = BoostingConfig(max_rounds=10_000)


@dataclass(frozen=True)
class TreeModel:
    """A fitted booster with its numeric feature columns and the validation loss of each training round.

    ``declined_share`` is the sampling fraction of declined rows used in training. Scores are corrected for it.
    """

    features: tuple[str, ...]
    booster: Forest
    held_out_losses: tuple[float, ...] = ()
    declined_share: float = 1.0

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        boosting: BoostingConfig = BoostingConfig(),
    ) -> "TreeModel":
        """Fit on labelled rows, holding out a random validation set for early stopping."""
        return cls.fit_each(rows, [features], boosting)[0]

    @classmethod
    def fit_each(
        cls,
        rows: DataFrame,
        feature_sets: Sequence[Sequence[str]],
        boosting: BoostingConfig,
    ) -> list["TreeModel"]:
        """Fit one model per feature set as in :meth:`fit`, concurrently and from one materialized copy of the rows."""
        split_df = rows.withColumn("held_out", in_holdout(_EARLY_STOPPING_FRACTION))
        features = list(dict.fromkeys(chain(*feature_sets)))
        dataset = TreeDataset(split_df, features, "held_out", models=len(feature_sets))
        return map_concurrently(
            rows.sparkSession, partial(dataset.fit, True, boosting), feature_sets
        )

    @classmethod
    def load(cls, store: Store) -> "TreeModel":
        metadata = store.read_json("model")
        forest = store.read_json("booster")
        if metadata is None or forest is None:
            raise FileNotFoundError(f"No complete model at {store.root}")
        booster = Forest(
            forest["edges"],
            forest["start"],
            tuple(Tree(*tree) for tree in forest["trees"]),
        )
        return cls(
            tuple(metadata["features"]),
            booster,
            tuple(metadata["losses"]),
            metadata["declined_share"],
        )

    @classmethod
    def load_or_fit(cls, store: Store, fit: Callable[[], "TreeModel"]) -> "TreeModel":
        """Load the model that an earlier run saved in ``store``, or fit and save it."""
        if store.read_json("model") is not None:
            return cls.load(store)
        model = fit()
        model.save(store)
        return model

    def save(self, store: Store) -> None:
        store.write_json("booster", self.booster._asdict())
        # Write the metadata last, since it serves as the completion marker.
        metadata = {
            "losses": self.held_out_losses,
            "declined_share": self.declined_share,
        }
        store.write_json("model", {"features": self.features, **metadata})

    def score(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        return score_models({name: self}, rows)

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, sorted by descending importance, then by name."""
        gains = dict.fromkeys(self.features, 0.0)
        for tree in self.booster.trees:
            for feature, gain in tree.gains:
                gains[self.features[feature]] += gain
        total = sum(gains.values()) or 1.0
        importances = {name: gain / total for name, gain in gains.items()}
        return dict(
            sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
        )

    def losses(self, rows: DataFrame) -> list[float]:
        """Compute the mean log-loss of labelled rows after each round, in a single pass."""
        return mean_losses(
            with_bins(rows, self.features, self.booster, ["label"]), self.booster
        )

    def summary(self) -> dict:
        return {
            "best_round": len(self.booster.trees),
            "rounds_trained": len(self.held_out_losses) or len(self.booster.trees),
            "feature_importance": self.importances(),
        }


def score_models(models: Mapping[str, TreeModel], rows: DataFrame) -> DataFrame:
    """Add each model's probability of label 1 under its name. Shared features are sent to Python only once."""
    ship_library(rows.sparkSession)
    # Spark fails on some feature expressions if it inlines them into the UDF call. A generator prevents the inlining.
    barrier_df = rows.withColumn("_once", explode(array(lit(0))))
    scored_df = barrier_df.withColumn("_chances", _chances(list(models.values())))
    score_cols = {name: col("_chances")[index] for index, name in enumerate(models)}
    return scored_df.withColumns(score_cols).drop("_once", "_chances")


class TreeDataset:
    """A labelled dataset shared by any number of models, each holding out one value of ``split_col``.

    Features are binned before repartitioning, so each is shuffled as one byte, and only once for all models
    that hold out the same split. ``models`` is the number fitted concurrently. If ``rows`` lacks ``split_col``,
    ``parts`` provides it for each ``line_no``.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        split_col: str,
        models: int = 1,
        parts: DataFrame | None = None,
    ):
        self.features = tuple(features)
        self.part = split_col
        self._rows, self._parts = rows, parts
        self._task_rows = (
            _MIN_ROWS_PER_TASK if models == 1 else _MIN_ROWS_FOR_CONCURRENCY
        )
        self._made: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def fit(
        self, held_out, boosting: BoostingConfig, features: Sequence[str] | None = None
    ) -> TreeModel:
        """Run :meth:`boost` and truncate the model to the earliest round with the lowest validation loss."""
        model = self.boost(held_out, boosting, features)
        if not (losses := model.held_out_losses):
            return model
        return replace(
            model, booster=model.booster.first(losses.index(min(losses)) + 1)
        )

    def boost(
        self, held_out, boosting: BoostingConfig, features: Sequence[str] | None = None
    ) -> TreeModel:
        """Train on all features or a subset until early stopping triggers, keeping every tree.

        Without validation rows, or with only one training class, train for ``min(patience, max_rounds)`` rounds.
        """
        features = tuple(features or self.features)
        counts = {
            group: count
            for group, count in self._counts().items()
            if group[0] is not None
        }
        declined, accepted = (
            sum(
                count
                for (split, label), count in counts.items()
                if split != held_out and label == target
            )
            for target in (0, 1)
        )
        train_count = declined + accepted
        fallback_rounds = min(boosting.patience, boosting.max_rounds)
        if not train_count:
            log.warning(
                "There are no rows to learn from; the model will give every row a probability of 0.5"
            )
            return TreeModel(
                features, Forest([[]] * len(features), 0.0, (Tree(),) * fallback_rounds)
            )

        edges, blocks = self._once(
            ("blocks", held_out), partial(self._binned, held_out, train_count)
        )
        feature_indices = [self.features.index(name) for name in features]
        initial_forest = Forest(
            [edges[i] for i in feature_indices],
            math.log((accepted + 0.5) / (declined + 0.5)),
        )
        validation_count = sum(counts.values()) - train_count
        losses = []
        with closing(BinnedRows(blocks, feature_indices, initial_forest)) as rows:
            if not (validation_count and accepted and declined):
                while len(rows.forest.trees) < fallback_rounds:
                    _grow(rows, boosting)
                return TreeModel(features, rows.forest.first(fallback_rounds))
            while not (stopping_round := find_stopping_round(losses, boosting)):
                losses += [loss / validation_count for loss in _grow(rows, boosting)]
            return TreeModel(
                features,
                rows.forest.first(stopping_round),
                tuple(losses[:stopping_round]),
            )

    def _counts(self) -> Counter:
        """Return the row count for each split and label."""
        groups = self._once(
            "counts",
            lambda: self._parted(self._rows)
            .groupBy(self.part, "label")
            .count()
            .collect(),
        )
        return Counter({(split, label): count for split, label, count in groups})

    def _binned(self, held_out, train_count: int) -> tuple[list[list[float]], RDD]:
        """Return each feature's bin edges, computed from training rows, and the binned blocks of all rows."""
        rows = self._source()
        is_held_out = col(self.part) == held_out
        is_sampled = ~is_held_out & (
            draw("line_no", SEED, "bins") < _BIN_EDGE_SAMPLE_ROWS / train_count
        )
        if self._parts is None:
            sample_df = rows.filter(is_sampled)
        else:
            sample_df = rows.join(broadcast(self._parts.filter(is_sampled)), "line_no")
        vectors = (
            sample_df.select(feature_vector(self.features))
            .toArrow()[0]
            .combine_chunks()
        )
        edges = bin_edges(vectors, len(self.features))
        passthrough_cols = [
            "line_no",
            "label",
            *([self.part] if self._parts is None else []),
        ]
        binned_df = self._dealt(
            self._parted(
                with_bins(rows, self.features, Forest(edges, 0.0), passthrough_cols)
            )
        )
        return edges, checkpoint_blocks(
            binned_df.withColumn("held_out", is_held_out).dropna(subset="held_out")
        )

    def _source(self) -> DataFrame:
        return self._rows

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return training_set(rows, self._task_rows, self._counts().total())

    def _parted(self, rows: DataFrame) -> DataFrame:
        return rows if self._parts is None else rows.join(self._parts, "line_no")

    def _once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the cached result for ``key``, calling ``compute`` only once even under concurrent access."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._made:
                self._made[key] = compute()
            return self._made[key]


class MaterializedTreeDataset(TreeDataset):
    """A dataset repartitioned once before binning, for models whose holdout splits, and hence bin edges, differ."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        split_col: str,
        models: int,
        passthrough_cols: Sequence[str] = (),
    ):
        columns = dict.fromkeys(
            [*passthrough_cols, "line_no", "label", split_col, *features]
        )
        super().__init__(select_columns(rows, columns), features, split_col, models)

    def stored(self) -> DataFrame:
        """Return the repartitioned, checkpointed rows, including the features and ``passthrough_cols``."""
        return self._once("rows", partial(super()._dealt, self._rows))

    def _source(self) -> DataFrame:
        return self.stored()

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows


def find_stopping_round(
    losses: Sequence[float], boosting: BoostingConfig
) -> int | None:
    """Return the round after which boosting stops, or None if no stopping criterion is met yet."""
    best_round = 1
    for current_round, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = current_round
        if (
            current_round - best_round == boosting.patience
            or current_round == boosting.max_rounds
        ):
            return current_round
    return None


def _grow(rows: BinnedRows, boosting: BoostingConfig) -> list[float]:
    """Run a batch of boosting rounds that share data passes, and return the total validation loss after each.

    Their learning rates sum to at most 1, so the batch cannot overshoot its initial residuals.
    """
    rounds = max(
        1,
        min(
            _SHARED_ROUNDS, int(1 / boosting.rate), _SHARED_LEAVES >> boosting.max_depth
        ),
    )
    structures = grow_tree_structures(
        rows, rounds, boosting.max_depth, boosting.min_leaf_rows
    )
    return rows.add(
        fit_leaves(rows, structures, rounds, _STEP_PER_RATE * boosting.rate)
    )


def _chances(models: Sequence[TreeModel]) -> Column:
    """Return an array column with each model's predicted probability of label 1."""
    names = dict.fromkeys(chain.from_iterable(model.features for model in models))
    columns = ", ".join(f"double(`{name}`) AS `{name}`" for name in names)

    @arrow_udf("array<double>")
    def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bins_by_model in _iter_binned_batches(models, batches):
            model_bins = zip(models, bins_by_model, strict=True)
            margins = [
                model.booster.margins(bins) + math.log(model.declined_share)
                for model, bins in model_bins
            ]
            offsets = np.arange(len(margins[0]) + 1, dtype=np.int32) * len(models)
            yield pa.ListArray.from_arrays(
                offsets, sigmoid(np.column_stack(margins)).ravel()
            )

    return predict_probabilities(expr(f"struct({columns})"))


def _iter_binned_batches(
    models: Sequence[TreeModel], batches: Iterator[pa.StructArray]
) -> Iterator[list[np.ndarray]]:
    """Yield each model's binned features, combining Arrow batches to amortize the overhead of tree traversal."""
    buffer, row_count = [], 0
    flush_threshold = min(
        _SCORED_ROWS, _SCORED_BYTES // sum(len(model.features) for model in models)
    )
    for batch in batches:
        values = {
            field.name: batch.field(field.name).fill_null(MISSING).to_numpy()
            for field in batch.type
        }
        buffer.append(
            [
                model.booster.binned(values[name] for name in model.features)
                for model in models
            ]
        )
        if (row_count := row_count + len(batch)) >= flush_threshold:
            yield [np.hstack(chunks) for chunks in zip(*buffer, strict=True)]
            buffer, row_count = [], 0
    if buffer:
        yield [np.hstack(chunks) for chunks in zip(*buffer, strict=True)]
