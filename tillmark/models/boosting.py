"""Boosted trees for churn and lifetime value: their settings, what they learn, and how they are fitted."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.targets import exceeds_cap, to_log_scale, from_log_scale
from tillmark.models.binned import (
    Bag,
    labels,
    log_loss_descent,
    squared_error_descent,
    get_vector_columns,
)
from tillmark.models.ensemble import predict_margin, predict_staged_margins
from tillmark.models.trees import BINS, to_mllib_model, binned_rows
from tillmark.operators.encoding import Encoding, sparse_vector_columns
from tillmark.operators.evaluation import accuracy, r_squared
from tillmark.operators.features import has_inputs, usable_for_churn, usable_for_log_clv
from tillmark.session import store
from tillmark.settings import MAX_CLV, SEED

# MLlib stores a training row as one integer per slot and runs a job per tree level. Below the minimum cell count,
# task startup overhead dominates; above the maximum, tasks put pressure on executor memory.
_MIN_CELLS_PER_TASK = 2_000_000
_MAX_CELLS_PER_TASK = 50_000_000

# As the data grows, scale out to this many tasks before increasing the partition size.
_INITIAL_TASKS = 8

# Beyond this depth, caching each row's node ID is cheaper than sending the partial tree to every task.
_DEEP_TREE_DEPTH = 10


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted tree model."""

    n_estimators: int = 50
    max_depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 1.0
    min_leaf_rows: int = 1

    def parameters(self, seed: int = SEED) -> dict:
        """Return the hyperparameters as keyword arguments for an MLlib estimator."""
        return {
            "maxIter": self.n_estimators,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.subsample,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": BINS,
            "cacheNodeIds": self.max_depth > _DEEP_TREE_DEPTH,
            "seed": seed,
        }


@dataclass(frozen=True)
class Churn:
    """Churn classification task over purchases, trained with log loss."""

    name = "churn"
    model_type = GBTClassificationModel
    descent = staticmethod(log_loss_descent)

    def usable(self) -> Column:
        """Return the filter condition for feature rows that are valid for training."""
        return usable_for_churn()

    def label(self) -> Column:
        """Return the training label."""
        return F.col("churn").cast("double")

    def margin_label(self) -> Column:
        """Return the label on the margin scale: -1 or 1."""
        return 2 * F.col("label") - 1

    def prediction(self, margin: Column) -> Column:
        """Convert the ensemble's margin to a predicted class."""
        return (margin > 0).cast("double")

    def merit(self, prediction_col: str = "prediction") -> Column:
        """Return the model selection metric, accuracy, as an aggregate expression."""
        return accuracy(F.col("label"), F.col(prediction_col))

    def stratum(self) -> Column | None:
        """Return the column used to stratify cross-validation folds."""
        return F.col("label").cast("int")

    def outputs(self, margin: Column | None = None) -> dict[str, Column]:
        """Derive the churn probability and class from `margin`, or from MLlib's `transform` output if it is None."""
        probability = (
            vector_to_array(F.col("probability"))[1]
            if margin is None
            else 1 - 1 / (1 + F.exp(2 * margin))
        )
        return {
            "churn_probability": probability,
            "predicted_churn": (probability > 0.5).cast("bigint"),
        }


@dataclass(frozen=True)
class LifetimeValue:
    """The task of predicting lifetime value, with squared error.

    On the log scale, predictions are capped at `max_clv`. Otherwise money is learned as it is, and nothing is capped.
    """

    log_scale: bool = True
    max_clv: float = MAX_CLV

    name = "clv"
    model_type = GBTRegressionModel
    descent = staticmethod(squared_error_descent)

    def usable(self) -> Column:
        """Return the filter condition for feature rows that are valid for training."""
        return usable_for_log_clv() if self.log_scale else has_inputs()

    def label(self) -> Column:
        """Return the training label, log-transformed if `log_scale` is set."""
        clv = F.col("customer_lifetime_value")
        return to_log_scale(clv) if self.log_scale else clv

    def margin_label(self) -> Column:
        """Return the label as a double; regression labels are already on the margin scale."""
        return F.col("label").cast("double")

    def prediction(self, margin: Column) -> Column:
        """Return the ensemble's margin unchanged as the prediction."""
        return margin

    def merit(self, prediction_col: str = "prediction") -> Column:
        """Return the model selection metric: aggregate R-squared of uncapped predictions on the label's scale."""
        return r_squared(F.col("label"), F.col(prediction_col))

    def stratum(self) -> Column | None:
        """Return None, since regression folds are not stratified."""
        return None

    def outputs(self, margin: Column | None = None) -> dict[str, Column]:
        """Derive the predicted CLV and cap flag from `margin`, or from MLlib's `transform` output if it is None."""
        prediction = F.col("prediction") if margin is None else margin
        if not self.log_scale:
            return {"predicted_clv": prediction, "was_capped": F.lit(False)}
        return {
            "predicted_clv": from_log_scale(prediction, self.max_clv),
            "was_capped": exceeds_cap(prediction, self.max_clv),
        }


Task = Churn | LifetimeValue


def repartition_for_training(df: DataFrame, num_cells: int) -> DataFrame:
    """Repartition training data into even partitions sized for MLlib, based on `num_cells` (rows times features).

    The partition count depends only on the data, and rows are partitioned and sorted by `row_id`. This keeps MLlib's
    seeded sampling deterministic across runs, retries and cluster sizes.
    """
    if not num_cells:
        raise ValueError("there are no usable rows to train on")
    num_partitions = max(
        min(_INITIAL_TASKS, num_cells // _MIN_CELLS_PER_TASK),
        math.ceil(num_cells / _MAX_CELLS_PER_TASK),
    )
    return df.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")


@dataclass(frozen=True)
class TrainingSet:
    """A task's labelled feature vectors, stored in sparse form."""

    task: Task
    rows: DataFrame
    slot_count: int

    @classmethod
    def store(
        cls, task: Task, encoded_df: DataFrame, encoding: Encoding, *extra_cols: str
    ) -> "TrainingSet":
        """Create a training set by persisting encoded rows with their `label` and `extra_cols`."""
        df = store(
            encoded_df.select(
                "row_id", *get_vector_columns(encoded_df.columns), "label", *extra_cols
            ),
            "training-rows",
        )
        df = df if "slots" in df.columns else df.withColumns(sparse_vector_columns())
        return cls(task, encoding.with_vector(df), encoding.slot_count)

    def where(self, condition: Column) -> "TrainingSet":
        """Filter the training set by `condition`, for example to select folds."""
        return replace(self, rows=self.rows.where(condition))

    def boost(
        self,
        boosting: BoostingParams = BoostingParams(),
        seed: int = SEED,
        parallelism: int = 1,
    ) -> PipelineModel:
        """Fit boosted trees on all feature slots. As in MLlib, the first tree fits the labels and has weight 1.

        `parallelism` is the number of concurrent fits sharing the cluster. It does not affect the fitted trees.
        """
        return self.boost_in_stages(boosting, seed, parallelism)(boosting.n_estimators)

    def boost_in_stages(
        self, boosting: BoostingParams, seed: int, parallelism: int
    ) -> Callable[[int], PipelineModel]:
        """Fit like `boost`, but return a function that builds a model from the first n trees."""
        rng = np.random.default_rng(seed % 2**64)
        trees = []
        weights = [1.0] + [float(boosting.learning_rate)] * (boosting.n_estimators - 1)
        labelled_df = self.rows.withColumn("label", self.task.margin_label())
        bagged = boosting.subsample != 1
        with binned_rows(
            labelled_df, self.slot_count, seed, side_by_side=parallelism, bagged=bagged
        ) as dataset:
            for weight in weights:
                bag = Bag([boosting.subsample], *rng.integers(2**32, size=2).tolist())
                target = self.task.descent if trees else labels
                trees.append(
                    dataset.grow(
                        target, bag, boosting.max_depth, boosting.min_leaf_rows
                    )
                )
                dataset.add(trees[-1], weight)

        def build_model(num_trees: int) -> PipelineModel:
            spark = self.rows.sparkSession
            parameters = replace(boosting, n_estimators=num_trees).parameters(seed)
            trees_and_weights = trees[:num_trees], weights[:num_trees]
            return PipelineModel(
                [
                    to_mllib_model(
                        spark,
                        self.task.model_type,
                        parameters,
                        dataset.bins,
                        *trees_and_weights,
                    )
                ]
            )

        return build_model


def truncate_model(
    spark: SparkSession, pipeline: PipelineModel, num_trees: int
) -> Model:
    """Truncate the boosted model to its first `num_trees` trees, equivalent to stopping the same fit early.

    MLlib has a public constructor that takes trees and their weights, but PySpark does not wrap it.
    """
    gbt_model = pipeline.stages[-1]
    java_model = gbt_model._java_obj
    java_class = getattr(spark._jvm, java_model.getClass().getName())
    return type(gbt_model)(
        java_class(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
    )


def evaluate_model(task: Task, model: Model, df: DataFrame) -> float | None:
    """Return the model's accuracy or R-squared on labelled vectors, or None if the metric is undefined."""
    scored_df = df.withColumn("prediction", task.prediction(predict_margin(model, df)))
    return scored_df.agg(task.merit()).first()[0]


def evaluate_stages(
    task: Task, model: Model, df: DataFrame, tree_counts: Sequence[int]
) -> dict[int, float | None]:
    """Compute the `evaluate_model` metric of the first n trees for each n in `tree_counts`, in a single pass."""
    scored_df = df.select(
        "label", predict_staged_margins(model, tree_counts, df).alias("margins")
    )
    predictions = {
        f"prediction_{index}": task.prediction(F.col("margins")[index])
        for index in range(len(tree_counts))
    }
    return dict(
        zip(
            tree_counts,
            scored_df.withColumns(predictions)
            .agg(*map(task.merit, predictions))
            .first(),
        )
    )
