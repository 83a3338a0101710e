"""A fitted model bundled with the preprocessing needed to score raw purchases."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillmark.models.boosting import (
    BoostingParams,
    Churn,
    LifetimeValue,
    Task,
    TrainingSet,
    evaluate_model,
)
from tillmark.models.ensemble import predict_margin
from tillmark.operators.encoding import Encoding
from tillmark.operators.features import has_inputs, purchase_features
from tillmark.operators.sampling import holdout_condition
from tillmark.settings import SEED
from tillmark.sources import files
from tillmark.sources.versions import VersionedOutput

_TASKS = {task.name: task for task in (Churn, LifetimeValue)}


@dataclass(frozen=True)
class Predictor:
    """A feature encoding and the tree ensemble trained on its output vectors."""

    task: Task
    encoding: Encoding
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        task: Task,
        features: DataFrame,
        encoding: Encoding,
        boosting_params: BoostingParams = BoostingParams(),
        seed: int = SEED,
        parallelism: int = 1,
    ) -> "Predictor":
        """Train on the feature rows that are valid for `task`. `parallelism` is the number of concurrent fits.

        `features` is scanned three times, so it should be materialised first. Only one scan encodes every row.
        """
        train_df = build_labelled_vectors(task, features, encoding)
        return cls(
            task,
            encoding,
            TrainingSet(task, train_df, encoding.slot_count).boost(
                boosting_params, seed, parallelism
            ),
        )

    @property
    def trees(self) -> Model:
        """The MLlib tree ensemble. Its feature indices match the encoding's vector slots."""
        return self.pipeline.stages[-1]

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        """Add the task's prediction columns to encoded rows, or to rows with only the `features` vector."""
        return vectors.withColumns(
            self.task.outputs(predict_margin(self.trees, vectors))
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Score feature rows, dropping those with missing inputs. Unseen categorical levels are ignored."""
        scored = self.score_vectors(self.encoding.encode(features.where(has_inputs())))
        return scored.select(*features.columns, *self.task.outputs())

    def merit(self, features: DataFrame) -> float | None:
        """Return the accuracy or R-squared on the valid feature rows, or None if the metric is undefined."""
        return evaluate_model(
            self.task,
            self.pipeline,
            build_labelled_vectors(self.task, features, self.encoding),
        )

    def features_of(self, purchases: DataFrame, as_of: datetime) -> DataFrame:
        """Build feature rows from cleaned purchases, counting the categories this model was trained on."""
        return purchase_features(purchases, as_of, self.encoding.categories)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version at `path`."""
        with VersionedOutput(spark, path).writing() as version_dir:
            self.pipeline.save(f"{version_dir}/pipeline")
            self.encoding.save(spark, f"{version_dir}/encoding")
            files.write_text(
                spark,
                f"{version_dir}/task.json",
                json.dumps({"name": self.task.name} | asdict(self.task)),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load the latest model version from `path`."""
        version_dir = VersionedOutput(spark, path).latest()
        task_config = json.loads(files.read_text(spark, f"{version_dir}/task.json"))
        task = _TASKS[task_config.pop("name")](**task_config)
        return cls(
            task,
            Encoding.load(spark, f"{version_dir}/encoding"),
            PipelineModel.load(f"{version_dir}/pipeline"),
        )


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the tree nodes of the latest model at `path`, in MLlib's storage format."""
    (nodes_path,) = files.find(
        spark, VersionedOutput(spark, path).latest(), "pipeline/stages/*/data"
    )
    return spark.read.parquet(nodes_path).select("treeID", "nodeData.*")


def build_labelled_vectors(
    task: Task, features: DataFrame, encoding: Encoding
) -> DataFrame:
    """Encode the feature rows that are valid for `task` and add the `label` column."""
    return encoding.encode(features.where(task.usable())).withColumn(
        "label", task.label()
    )


def split_train_test(task: Task, features: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the rows that are valid for `task` with an `is_test` flag. Each task samples its own holdout set."""
    valid_df = features.where(task.usable())
    return valid_df.withColumn(
        "is_test", holdout_condition(valid_df, seed=seed, stream=f"{task.name} holdout")
    )


def score_holdout(predictor: Predictor, split_df: DataFrame) -> DataFrame:
    """Return all rows of `split_df`, with predictions for test rows and nulls for training rows."""
    return predictor.score(split_df.where("is_test")).unionByName(
        split_df.where("not is_test"), allowMissingColumns=True
    )


def fit_and_score_holdout(
    task: Task,
    features: DataFrame,
    encoding: Encoding,
    boosting_params: BoostingParams = BoostingParams(),
    seed: int = SEED,
) -> DataFrame:
    """Train one model on a random split of the valid rows and score the holdout set."""
    split_df = split_train_test(task, features, seed)
    return score_holdout(
        Predictor.fit(
            task, split_df.where("not is_test"), encoding, boosting_params, seed
        ),
        split_df,
    )
