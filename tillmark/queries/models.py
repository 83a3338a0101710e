"""Queries that train models.

Untuned models use 50 trees of depth 5 and a learning rate of 0.1. Tuning defaults to `QUICK_SEARCH`: 2 candidates with
50 or 100 trees, both at depth 5, learning rate 0.1 and subsample 0.8. Pass `search=Search()` for the full
hyperparameter search of 20 candidates with up to 400 trees of depth 20.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.models import baselines, insight
from tillmark.models.backtest import backtest_lapses, backtest_report
from tillmark.models.boosting import BoostingParams, Churn, LifetimeValue, Task
from tillmark.models.forecast import forecast_revenue
from tillmark.models.learning_curve import LONGEST_BOOSTING, learning_curve
from tillmark.models.predictor import (
    Predictor,
    fit_and_score_holdout,
    build_labelled_vectors,
    read_tree_nodes,
)
from tillmark.models.tuning import QUICK_SEARCH, Search, tune
from tillmark.operators.cleaning import clean_purchases, get_new_purchases
from tillmark.operators.curves import threshold_curve
from tillmark.operators.customers import aggregate_by_customer
from tillmark.operators.encoding import Encoding
from tillmark.operators.features import new_purchase_features, purchase_features
from tillmark.plans import training
from tillmark.plans.modelling import run_modelling
from tillmark.plans.refresh import published_customers, refresh
from tillmark.plans.retraining import catch_up_schedule, retrain_on_schedule
from tillmark.plans.scoring import score_with_saved_models, train_and_save
from tillmark.queries.common import (
    read_cleaned_purchases,
    build_history_features,
    read_raw_purchases,
)
from tillmark.queries.exports import export_prepared
from tillmark.session import run_concurrently, materialise, scratch_folder, store
from tillmark.settings import FEED_AS_OF, HISTORY_AS_OF
from tillmark.sources.catalog import Warehouse
from tillmark.sources.csv_files import write_csv
from tillmark.sources.tables import read_table

BACKTEST_CUTOFFS = (datetime(2022, 7, 1), datetime(2023, 1, 1), datetime(2023, 7, 1))


def _output_folders(spark: SparkSession) -> tuple[str, str]:
    base_dir = scratch_folder(spark, "modelling")
    return f"{base_dir}/models", f"{base_dir}/results"


def _train_and_save_model(spark: SparkSession, data_dir: str, task: Task) -> str:
    """Train a model on all historical purchases, save it, and return its path."""
    models_dir = scratch_folder(spark, "models")
    train_and_save(
        read_raw_purchases(spark, data_dir), models_dir, HISTORY_AS_OF, (task,)
    )
    return training.model_path(models_dir, task)


def fit_churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a churn classifier without class balancing or tuning, and return its holdout probabilities."""
    scored = fit_and_score_holdout(Churn(), *build_history_features(spark, data_dir))
    actual = F.col("churn").alias("actual_churn")
    return scored.select(
        "row_id", actual, "is_test", "churn_probability", "predicted_churn"
    )


def churn_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves for `fit_churn_classifier`, flagging the threshold with the best F1."""
    scored = store(
        fit_churn_classifier(spark, data_dir).where("is_test"), "held-out-scores"
    )
    return threshold_curve(scored, "actual_churn", "churn_probability")


def churn_learning_curve(
    spark: SparkSession, data_dir: str, boosting: BoostingParams = LONGEST_BOOSTING
) -> DataFrame:
    """Compute churn training and holdout loss after each tree (400 by default), to show where loss plateaus."""
    return learning_curve(*build_history_features(spark, data_dir), boosting)


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual six-month churn at three cutoff dates, and write a report."""
    predictions = store(
        backtest_lapses(read_cleaned_purchases(spark, data_dir), BACKTEST_CUTOFFS),
        "backtest",
    )
    write_csv(backtest_report(predictions), scratch_folder(spark, "backtest-report"))
    return predictions


def fit_clv_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lifetime value regressor trained directly on money, and its uncapped predictions for held-out purchases."""
    scored = fit_and_score_holdout(
        LifetimeValue(log_scale=False), *build_history_features(spark, data_dir)
    )
    return scored.select(
        "row_id",
        F.col("customer_lifetime_value").alias("actual_clv"),
        "is_test",
        "predicted_clv",
    )


def _tune_and_save_model(
    task: Task, features: DataFrame, encoding: Encoding, search: Search
) -> DataFrame:
    """Tune on all valid rows, save the refitted best model, and return the trials."""
    spark = features.sparkSession
    pipeline, trials = tune(
        task, build_labelled_vectors(task, features, encoding), encoding, search
    )
    Predictor(task, encoding, pipeline).save(
        spark, scratch_folder(spark, f"tuned-{task.name}")
    )
    return trials


def churn_random_search(
    spark: SparkSession, data_dir: str, search: Search = QUICK_SEARCH
) -> DataFrame:
    """Return 3-fold cross-validation accuracy per churn candidate (by default 2: 50 or 100 trees of depth 5)."""
    return _tune_and_save_model(
        Churn(), *build_history_features(spark, data_dir), search
    )


def clv_random_search(
    spark: SparkSession, data_dir: str, search: Search = QUICK_SEARCH
) -> DataFrame:
    """Return 3-fold cross-validation R-squared per regressor candidate (by default 2: 50 or 100 trees of depth 5)."""
    return _tune_and_save_model(
        LifetimeValue(), *build_history_features(spark, data_dir), search
    )


def random_search(
    spark: SparkSession, data_dir: str, search: Search = QUICK_SEARCH
) -> DataFrame:
    """Tune both models on a shared feature set, and return the best hyperparameters for each."""
    features, encoding = build_history_features(spark, data_dir)

    def find_best_trial(task: Task) -> DataFrame:
        trials = _tune_and_save_model(task, features, encoding, search)
        return (
            trials.where("is_best")
            .select(F.lit(task.name).alias("model_name"), "*")
            .drop("is_best")
        )

    churn, clv = run_concurrently(
        spark,
        lambda: find_best_trial(Churn()),
        lambda: find_best_trial(LifetimeValue()),
    )
    return churn.unionByName(clv)


def churn_workflow(
    spark: SparkSession, data_dir: str, search: Search = QUICK_SEARCH
) -> DataFrame:
    """Run the churn workflow (encode, balance, split, tune, evaluate, save) and return holdout predictions."""
    return training.run_churn_workflow(
        *build_history_features(spark, data_dir), *_output_folders(spark), search
    )


def clv_workflow(
    spark: SparkSession, data_dir: str, search: Search = QUICK_SEARCH
) -> DataFrame:
    """Encode, split, tune, evaluate and save the lifetime value regressor, and give its hold-out predictions."""
    return training.run_clv_workflow(
        *build_history_features(spark, data_dir), *_output_folders(spark), search
    )


def modelling_workflow(
    spark: SparkSession, data_dir: str, search: Search = QUICK_SEARCH
) -> DataFrame:
    """Run the modelling stage on the prepared history, and count each model's holdout (actual, predicted) pairs."""
    return run_modelling(
        spark,
        export_prepared(spark, data_dir),
        *_output_folders(spark),
        HISTORY_AS_OF,
        search,
    )


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, search: Search = QUICK_SEARCH
) -> DataFrame:
    """Prepare, model and publish from the raw exports, then aggregate the published tables by customer."""
    warehouse = Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, "export_lines")
    refresh(lines, scratch_folder(spark, "refresh"), warehouse, HISTORY_AS_OF, search)
    return published_customers(warehouse)


def churn_unseen_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities for customers excluded from scaling, class balancing and training."""
    return training.predict_unseen_customer_churn(
        read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF
    )


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest with gradient-boosted trees on the same holdout set, and write a metrics report."""
    comparison = materialise(
        baselines.forest_against_boosting(*build_history_features(spark, data_dir))
    )
    write_csv(
        baselines.comparison_report(comparison), scratch_folder(spark, "comparison")
    )
    return comparison


def churn_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn odds ratio per standard deviation of each numeric feature."""
    return baselines.odds_ratios(
        purchase_features(read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF)
    )


def future_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 2023 net revenue, with forecasts for holdout customers from earlier purchases only."""
    return forecast_revenue(
        read_cleaned_purchases(spark, data_dir),
        datetime(2023, 1, 1),
        datetime(2024, 1, 1),
    )


def _compute_importances(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    return insight.ranked_importances(
        spark, Predictor.load(spark, _train_and_save_model(spark, data_dir, task))
    )


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encoded features of a saved and reloaded churn model by importance, flagging the top five."""
    is_top = F.col("importance_rank") <= insight.TOP_FEATURES
    return _compute_importances(spark, data_dir, Churn()).withColumn(
        "is_top_five", is_top
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn model's five most important encoded features in rank order, for a bar chart."""
    return insight.top_features(_compute_importances(spark, data_dir, Churn()))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot of the lifetime value model ranked by importance."""
    return _compute_importances(spark, data_dir, LifetimeValue())


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the churn model's input features by importance, aggregating over the levels of each one-hot feature."""
    return insight.ranked_inputs(
        spark, Predictor.fit(Churn(), *build_history_features(spark, data_dir))
    )


def churn_prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase the prediction most for each customer predicted to churn."""
    model_path = _train_and_save_model(spark, data_dir, Churn())
    return insight.explain_churn(
        read_cleaned_purchases(spark, data_dir), model_path, HISTORY_AS_OF
    )


def model_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain scaling, encoding and a churn classifier, and return each customer's mean churn probability."""
    features, encoding = build_history_features(spark, data_dir)
    scored = Predictor.fit(Churn(), features, encoding).score(features)
    return aggregate_by_customer(
        scored,
        measures.row_count(),
        F.avg("churn_probability").alias("churn_probability"),
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime value that a model of the history predicts for every purchase, and whether it was capped."""
    features, encoding = build_history_features(spark, data_dir)
    scored = Predictor.fit(LifetimeValue(), features, encoding).score(features)
    return scored.select("row_id", "customer_id", "predicted_clv", "was_capped")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a churn model, and compute per-tree statistics from the saved files."""
    is_split = F.col("leftChild") >= 0
    nodes = read_tree_nodes(spark, _train_and_save_model(spark, data_dir, Churn()))
    return nodes.groupBy(F.col("treeID").alias("tree_no")).agg(
        F.count_if(is_split).alias("splits"),
        F.count_if(~is_split).alias("leaves"),
        F.count_distinct(F.when(is_split, F.col("split.featureIndex"))).alias(
            "slots_used"
        ),
    )


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a saved churn model, and score the feed's new purchases with their customers' updated profiles."""
    predictor = Predictor.load(spark, _train_and_save_model(spark, data_dir, Churn()))
    history = read_cleaned_purchases(spark, data_dir)
    new_purchases = get_new_purchases(
        clean_purchases(read_table(spark, data_dir, "purchase_feed")), history
    )
    scored = predictor.score(
        new_purchase_features(
            history, new_purchases, FEED_AS_OF, predictor.encoding.categories
        )
    )
    return scored.select(
        "row_id", "customer_id", "churn_probability", "predicted_churn"
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models on historical data, then score historical and new purchases with the saved models."""
    history = read_raw_purchases(spark, data_dir)
    models_dir, results_dir = _output_folders(spark)
    train_and_save(history, models_dir, HISTORY_AS_OF)
    purchases = history.unionByName(
        get_new_purchases(read_table(spark, data_dir, "purchase_feed"), history)
    )
    return score_with_saved_models(
        purchases, models_dir, f"{results_dir}/scores", FEED_AS_OF
    )


def scheduled_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the history, retrain twice as the feed and corrections arrive, and return each decision."""
    feed, corrections = (
        read_table(spark, data_dir, name)
        for name in ("purchase_feed", "purchase_corrections")
    )
    schedule = catch_up_schedule(feed, corrections, HISTORY_AS_OF, cycles=2)
    output_dir = scratch_folder(spark, "retraining")
    return retrain_on_schedule(
        read_raw_purchases(spark, data_dir), feed, corrections, output_dir, schedule
    )
