"""The churn and lifetime value workflows: encode, split, tune, evaluate and save.

Both split by purchase, and churn is balanced before the split. One customer's rows therefore fall on both sides,
which makes their scores optimistic. `churn_of_unseen_customers` measures without that leak.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.targets import residual
from tillmark.models.boosting import (
    BoostingParams,
    Churn,
    LifetimeValue,
    Task,
    TrainingSet,
)
from tillmark.models.predictor import (
    Predictor,
    build_labelled_vectors,
    score_holdout,
    split_train_test,
)
from tillmark.models.tuning import Search, tune
from tillmark.operators.customers import collect_categories, aggregate_by_customer
from tillmark.operators.encoding import Encoding
from tillmark.operators.evaluation import classification_report, error_report
from tillmark.operators.features import purchase_features, find_unusable_rows
from tillmark.operators.oversampling import balanced_rows
from tillmark.operators.sampling import holdout_condition
from tillmark.session import run_concurrently, materialise
from tillmark.settings import SEED
from tillmark.sources.csv_files import write_csv
from tillmark.sources.versions import write_parquet


def model_path(models_dir: str, task: Task) -> str:
    """Return the path to a task's model under `models_dir`."""
    return f"{models_dir}/{task.name}"


def result_path(results_dir: str, task: Task, name: str) -> str:
    """Return the path to a task's named output under `results_dir`."""
    return f"{results_dir}/{task.name}_{name}"


def _build_balanced_vectors(
    features: DataFrame, encoding: Encoding, seed: int
) -> DataFrame:
    """Oversample the usable rows to balance the churn classes and return labelled feature vectors."""
    task = Churn()
    balanced_df = balanced_rows(
        encoding.encode(features.where(task.usable())), seed=seed
    )
    slots_df = materialise(
        balanced_df.select(
            "row_id", "customer_id", "churn", "is_synthetic", "slots", "slot_values"
        )
    )
    return encoding.with_vector(slots_df).withColumn("label", task.label())


def _save_model_and_results(
    predictor: Predictor,
    features: DataFrame,
    trials: DataFrame,
    models_dir: str,
    results_dir: str,
    **reports: DataFrame,
) -> None:
    """Save the model, write its tuning trials and unusable rows as Parquet, and write `reports` as CSV."""
    spark = features.sparkSession
    task = predictor.task
    unusable_df = find_unusable_rows(features.where(~task.usable()))
    run_concurrently(
        spark,
        partial(predictor.save, spark, model_path(models_dir, task)),
        partial(write_parquet, trials, result_path(results_dir, task, "trials")),
        partial(
            write_parquet, unusable_df, result_path(results_dir, task, "set_aside")
        ),
        *(
            partial(write_csv, df, result_path(results_dir, task, name))
            for name, df in reports.items()
        ),
    )


def run_churn_workflow(
    features: DataFrame,
    encoding: Encoding,
    models_dir: str,
    results_dir: str,
    search: Search = Search(),
    seed: int = SEED,
) -> DataFrame:
    """Oversample and split the data, then tune and save the churn classifier.

    Returns the usable rows, with predictions for the test set. Synthetic test rows are included in the classification
    report, but have no customer and are not returned.
    """
    task = Churn()
    balanced_df = _build_balanced_vectors(features, encoding, seed).withColumnRenamed(
        "churn", "actual_churn"
    )
    split_df = balanced_df.withColumn(
        "is_test", holdout_condition(balanced_df, seed=seed, stream="churn holdout")
    )
    pipeline, trials = tune(task, split_df.where("not is_test"), encoding, search, seed)
    predictor = Predictor(task, encoding, pipeline)
    test_df = materialise(
        predictor.score_vectors(split_df.where("is_test")).drop(
            "features", "slots", "slot_values"
        )
    )
    _save_model_and_results(
        predictor,
        features,
        trials,
        models_dir,
        results_dir,
        report=classification_report(test_df),
    )
    real_df = test_df.unionByName(
        split_df.where("not is_test"), allowMissingColumns=True
    ).where("not is_synthetic")
    return real_df.select(
        "row_id", "customer_id", "actual_churn", "is_test", "predicted_churn"
    )


def run_clv_workflow(
    features: DataFrame,
    encoding: Encoding,
    models_dir: str,
    results_dir: str,
    search: Search = Search(),
    seed: int = SEED,
    task: LifetimeValue = LifetimeValue(),
) -> DataFrame:
    """Split, tune and save the lifetime value regressor; returns the usable rows, predicted where held out."""
    split_df = split_train_test(task, features, seed)
    train_df = build_labelled_vectors(task, split_df.where("not is_test"), encoding)
    pipeline, trials = tune(task, train_df, encoding, search, seed)
    predictor = Predictor(task, encoding, pipeline)
    scored_df = score_holdout(predictor, split_df).withColumnRenamed(
        "customer_lifetime_value", "actual_clv"
    )
    scored_df = materialise(
        scored_df.select(
            "row_id",
            "customer_id",
            "actual_clv",
            "is_test",
            "predicted_clv",
            residual(),
            "was_capped",
        )
    )
    test_df = scored_df.where("is_test")
    residuals = test_df.select("row_id", "predicted_clv", "residual")
    _save_model_and_results(
        predictor,
        features,
        trials,
        models_dir,
        results_dir,
        report=error_report(test_df),
        residuals=residuals,
    )
    return scored_df.drop("was_capped")


def predict_unseen_customer_churn(
    purchases: DataFrame,
    as_of: datetime,
    boosting_params: BoostingParams = BoostingParams(),
    seed: int = SEED,
) -> DataFrame:
    """Split by customer, then scale, encode, oversample and train using only the training customers.

    Returns one row per customer with usable purchases, including the mean churn probability for test customers.
    """
    task = Churn()
    categories = collect_categories(purchases)
    usable_df = materialise(
        purchase_features(purchases, as_of, categories).where(task.usable())
    )
    first_churn = measures.first_by_row_id("churn").alias("actual_churn")
    customers_df = materialise(
        aggregate_by_customer(usable_df, F.count("*").alias("usable_rows"), first_churn)
    )
    is_test = holdout_condition(customers_df, "customer_id", seed=seed)

    encoding = Encoding.fit(usable_df.where(~is_test), categories)
    train_df = _build_balanced_vectors(usable_df.where(~is_test), encoding, seed)
    training_set = TrainingSet(task, train_df, encoding.slot_count)
    predictor = Predictor(task, encoding, training_set.boost(boosting_params, seed))
    mean_probability = F.avg("churn_probability").alias("churn_probability")
    probabilities_df = aggregate_by_customer(
        predictor.score(usable_df.where(is_test)), mean_probability
    )
    return customers_df.withColumn("is_test", is_test).join(
        probabilities_df, "customer_id", "left"
    )
