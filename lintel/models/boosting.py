"""Preprocessing and MLlib's gradient-boosted trees, fitted and saved as one unit.

``pyspark.ml.Pipeline`` cannot be used for fitting: it would encode the training rows as unseen
data, leaking each row's label into its features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lintel.features.preprocessing import Preprocessor, PreprocessorModel
from lintel.features.scaling import StandardizerModel
from lintel.features.stage import Stage
from lintel.functions.scores import decision
from lintel.functions.values import column, as_double
from lintel.operators.moments import compute_moments
from lintel.operators.ordering import RangeBoundaries
from lintel.operators.splits import compute_class_weight, count_rows_by_class
from lintel.workspace import cached, materialized, run_concurrently, get_checkpoint_dir

PREDICTED = "predicted"
SCORE = "score"

LOSSES = {"RMSE": "squared", "MAE": "absolute"}

# Replaces missing values in unscaled features; smaller than any real value.
_MISSING_SENTINEL = -1e150
_ROUNDS_PER_CHECKPOINT = 10
# A task reads up to about 450 bytes of cached blocks per row.
_ROWS_PER_TASK = 750_000

_VECTOR = "_vector"
_LABEL = "_label"
_WEIGHT = "_weight"
_OUTPUT = "_output"


@dataclass(eq=False)
class BoostingParams(Stage):
    """Boosting hyperparameters. A model with fewer ``rounds`` is a prefix of one with more.

    The defaults suit a production model. Fitting runs ``rounds * depth`` sequential Spark jobs.

    Attributes:
        tasks: Number of training partitions. Defaults to the session's default parallelism, or a
            multiple of it that keeps partitions small. MLlib picks split candidates from a sample
            of each partition, so this value affects the model and is saved with it.
    """

    rounds: int = 1000
    depth: int = 6
    bins: int = 255
    min_leaf_rows: int = 5
    step: float = 0.1
    seed: int = 42
    tasks: int | None = None

    def settled(self, spark: SparkSession, n_rows: int) -> BoostingParams:
        """Return a copy with ``tasks`` resolved for ``n_rows`` training rows."""
        cores = spark.sparkContext.defaultParallelism
        tasks_per_core = max(math.ceil(n_rows / (cores * _ROWS_PER_TASK)), 1)
        return replace(self, tasks=self.tasks or cores * tasks_per_core)

    def tree_options(self) -> dict:
        return {
            "maxIter": self.rounds,
            "maxDepth": self.depth,
            "maxBins": self.bins,
            "minInstancesPerNode": self.min_leaf_rows,
            "stepSize": self.step,
            "seed": self.seed,
            "checkpointInterval": _ROUNDS_PER_CHECKPOINT,
            "featuresCol": _VECTOR,
            "labelCol": _LABEL,
        }


# Trains only the first rounds of the default model, for experiments and reports.
FAST_BOOSTING_PARAMS = BoostingParams(rounds=20)


@dataclass(eq=False)
class BoostedRegressor(Stage, Estimator):
    """Gradient-boosted regressor that ignores unlabelled rows. ``loss`` is ``RMSE`` or ``MAE``.

    The trees are trained on the standardized label. With absolute loss, each round changes a
    prediction by at most the step size, which would be negligible on the original label scale.
    """

    preprocessor: Preprocessor
    boosting: BoostingParams
    loss: str = "RMSE"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.loss not in LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}; choose from {list(LOSSES)}")

    def _fit(self, df: DataFrame) -> BoostedRegressionModel:
        label_col = self.preprocessor.label
        df = df.filter(as_double(label_col).isNotNull())
        (label_stats,), (features, prepared) = run_concurrently(
            df.sparkSession,
            lambda: compute_moments(df, [label_col]),
            lambda: _prepare_features(self.preprocessor, df),
        )
        scaler = StandardizerModel.of({label_col: label_stats})
        estimator = GBTRegressor(
            lossType=LOSSES[self.loss],
            predictionCol=_OUTPUT,
            **self.boosting.tree_options(),
        )
        target = scaler.scaled(label_col).alias(_LABEL)
        template = replace(
            self, boosting=self.boosting.settled(df.sparkSession, label_stats.n)
        )
        with _cached_training_set(
            features, prepared, template.boosting, label_stats.n, target
        ) as train_df:
            trees, slots = _fit_trees(estimator, features, train_df)
        return BoostedRegressionModel(template, features, scaler, trees, slots)


@dataclass(eq=False)
class BoostedRegressionModel(Stage, Model):
    """Fitted regressor that adds a ``predicted`` column on the original label scale.

    ``template`` is the estimator for refitting the same model on other data. ``slots`` holds the
    indices of the features and missing-value indicators that the trees were trained on.
    """

    template: BoostedRegressor
    features: PreprocessorModel
    label_scaler: StandardizerModel
    trees: GBTRegressionModel
    slots: list[int] | None = None

    def rmse_by_round(self, df: DataFrame, training: bool = False) -> list[float]:
        """Return the RMSE on ``df`` after each boosting round, computed in a single scan.

        Set ``training`` if ``df`` is the training set, so it is encoded as it was during fitting.
        """
        label_col = self.template.preprocessor.label
        df = df.filter(as_double(label_col).isNotNull())
        transform = (
            self.features.transform_training
            if training
            else self.features.transform_new
        )
        scaled_label = self.label_scaler.scaled(label_col).alias(_LABEL)
        prepared = transform(df, into=_feature_columns(self.features))
        assembled_df = prepared.select(_vector(self.features, self.slots), scaled_label)
        _, label_stddev = self.label_scaler.statistics[label_col]
        mse_by_round = self.trees.evaluateEachIteration(assembled_df, "squared")
        return [math.sqrt(mse) * label_stddev for mse in mse_by_round]

    def _transform(self, df: DataFrame) -> DataFrame:
        prediction = self.label_scaler.unscaled(
            self.template.preprocessor.label, col(_OUTPUT)
        )
        scored_df = _predict_with_trees(self.features, self.trees, self.slots, df)
        return scored_df.withColumn(PREDICTED, prediction).drop(_OUTPUT)


@dataclass(eq=False)
class BoostedClassifier(Stage, Estimator):
    """Gradient-boosted binary classifier, trained on the rows labelled 0 or 1.

    If ``balanced`` is set, both classes get the same total weight.
    """

    preprocessor: Preprocessor
    boosting: BoostingParams
    balanced: bool = True

    def _fit(self, df: DataFrame) -> BoostedClassificationModel:
        label_col = self.preprocessor.label
        df = df.filter(column(label_col).isin(0, 1))
        class_counts, (features, prepared) = run_concurrently(
            df.sparkSession,
            lambda: count_rows_by_class(df, label_col),
            lambda: _prepare_features(self.preprocessor, df),
        )
        weight = (
            compute_class_weight(label_col, class_counts) if self.balanced else lit(1.0)
        )
        targets = column(label_col).cast("double").alias(_LABEL), weight.alias(_WEIGHT)
        estimator = GBTClassifier(weightCol=_WEIGHT, **self.boosting.tree_options())
        n_rows = sum(class_counts.values())
        template = replace(
            self, boosting=self.boosting.settled(df.sparkSession, n_rows)
        )
        with _cached_training_set(
            features, prepared, template.boosting, n_rows, *targets
        ) as train_df:
            trees, slots = _fit_trees(estimator, features, train_df)
        trees.setProbabilityCol(_OUTPUT).setRawPredictionCol(
            "_margin"
        ).setPredictionCol("_class")
        return BoostedClassificationModel(template, features, trees, slots)


@dataclass(eq=False)
class BoostedClassificationModel(Stage, Model):
    """Fitted classifier that adds ``score`` (probability of class 1) and ``predicted`` (class)."""

    template: BoostedClassifier
    features: PreprocessorModel
    trees: GBTClassificationModel
    slots: list[int] | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = _predict_with_trees(self.features, self.trees, self.slots, df)
        scored_df = scored_df.withColumn(SCORE, vector_to_array(col(_OUTPUT))[1])
        predictions_df = scored_df.withColumn(PREDICTED, decision(col(SCORE)))
        return predictions_df.drop(_OUTPUT, "_margin", "_class")


def _prepare_features(
    preprocessor: Preprocessor, df: DataFrame
) -> tuple[PreprocessorModel, DataFrame]:
    features, boundaries = run_concurrently(
        df.sparkSession,
        lambda: preprocessor.fit(df),
        lambda: (
            RangeBoundaries.of(df, preprocessor.order) if preprocessor.encoded else None
        ),
    )
    return features, features.transform_training(
        df, boundaries, _feature_columns(features)
    )


def _feature_columns(features: PreprocessorModel) -> list[str]:
    """Return the name of one scalar column per feature.

    Spark caches and reads scalar columns far more cheaply than a vector. An intermediate array
    would lengthen the generated code, which is recompiled on every fit.
    """
    return [f"_feature_{i}" for i in range(len(features.feature_names()))]


def _tree_input_expressions(features: PreprocessorModel) -> list[str]:
    """Build SQL expressions over ``_feature_columns`` that encode missing values distinctly.

    MLlib rejects missing values. Scaled features are mean-imputed and get a missing-value
    indicator, which keeps predictions sensible if the training data had no such rows. All other
    features are filled with ``_MISSING_SENTINEL``.
    """
    feature_cols = _feature_columns(features)
    if not feature_cols:
        raise ValueError("there is no feature to learn from")
    n_unscaled = len(feature_cols) - len(features.settings.scaled)
    input_specs = [
        *((name, name, _MISSING_SENTINEL) for name in feature_cols[:n_unscaled]),
        *((name, name, "0D") for name in feature_cols[n_unscaled:]),
        *((name, "0D", "1D") for name in feature_cols[n_unscaled:]),
    ]
    return [
        f"if(abs({name}) < double('inf'), {if_present}, {if_missing})"
        for name, if_present, if_missing in input_specs
    ]


def _vector(features: PreprocessorModel, slots: Sequence[int] | None) -> Column:
    """Assemble the ``_tree_input_expressions`` at ``slots`` (all if ``None``) into a vector."""
    input_exprs = _tree_input_expressions(features)
    selected_exprs = (
        input_exprs if slots is None else [input_exprs[slot] for slot in slots]
    )
    metadata = {"ml_attr": {"num_attrs": len(selected_exprs)}}
    return array_to_vector(F.expr(f"array({', '.join(selected_exprs)})")).alias(
        _VECTOR, metadata=metadata
    )


@contextmanager
def _cached_training_set(
    features: PreprocessorModel,
    prepared: DataFrame,
    boosting: BoostingParams,
    n: int,
    *targets: Column,
) -> Iterator[DataFrame]:
    """Cache the ``n`` training rows, partitioned and sorted by key.

    The layout is deterministic: it depends only on the key and the number of tasks.
    """
    if not n:
        raise ValueError("there is no labelled row to learn from")
    get_checkpoint_dir(prepared.sparkSession)
    key = column(features.settings.order)
    df = prepared.select(key, *_feature_columns(features), *targets)
    # Truncate the long target-encoding lineage, which each of the many tree jobs would serialize.
    with materialized(df) if features.encoder else nullcontext(df) as df:
        partitioned_df = df.repartition(boosting.tasks, key).sortWithinPartitions(key)
        with cached(partitioned_df.drop(key)) as train_df:
            yield train_df


def _fit_trees(
    estimator: Estimator, features: PreprocessorModel, train_df: DataFrame
) -> tuple[Model, list[int]]:
    """Fit on the non-constant ``_tree_input_expressions``; return the model and their indices.

    Trees cannot split on a constant, such as the indicator of a feature that is never missing,
    but MLlib would still keep it in memory and aggregate it for every row, level and tree.
    """
    non_constant_df = train_df.selectExpr(
        *(f"min({expr}) < max({expr})" for expr in _tree_input_expressions(features))
    )
    slots = [
        slot for slot, is_used in enumerate(non_constant_df.first()) if is_used
    ] or [0]
    assembled_df = train_df.select("*", _vector(features, slots)).drop(
        *_feature_columns(features)
    )
    return estimator.fit(assembled_df), slots


def _predict_with_trees(
    features: PreprocessorModel,
    trees: Model,
    slots: Sequence[int] | None,
    df: DataFrame,
) -> DataFrame:
    feature_cols = _feature_columns(features)
    assembled_df = features.transform_new(df, feature_cols).select(
        "*", _vector(features, slots)
    )
    return trees.transform(assembled_df).drop(_VECTOR, *feature_cols)
