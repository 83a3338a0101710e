"""Queries for feature engineering, validation and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.targets import to_log_scale
from tillmark.operators.cleaning import clean_purchases, get_new_purchases
from tillmark.operators.customers import collect_categories, with_lifetime_value
from tillmark.operators.distributions import drift, target_correlations
from tillmark.operators.encoding import Encoding, Scaling, fit_levels, level_slots
from tillmark.operators.features import (
    NUMERIC_INPUTS,
    TARGET_COLUMNS,
    new_purchase_features,
    has_inputs,
    purchase_features,
    find_unusable_rows,
)
from tillmark.operators.history import with_history
from tillmark.queries.common import (
    ALL_PURCHASES,
    CATEGORIES,
    CATEGORY_COUNTS,
    CLEANED,
    FEATURES,
    FEED_END,
    HISTORY_END,
    NEW_PURCHASES,
    category_cells_sql,
    read_cleaned_purchases,
    days_between_sql,
    features_sql,
    build_history_features,
    read_raw_purchases,
)
from tillmark.session import materialise, scratch_folder
from tillmark.settings import FEED_AS_OF, HISTORY_AS_OF
from tillmark.sources.tables import read_table

_Z_COLUMNS = (
    "z_age",
    "z_amount",
    "z_returns",
    "z_revenue_per_purchase",
    "z_frequency",
    "z_days_since",
)


def _z_scores_sql(source: str = "purchases", as_of: str = HISTORY_END) -> str:
    """Build a SQL subquery of z-scores for a raw `source`, using historical means and standard deviations."""
    z_score_exprs = ", ".join(
        f"""({name} - (SELECT avg({name}) FROM fitted))
            / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 'inf'::DOUBLE) FROM fitted) AS {alias}"""
        for name, alias in zip(NUMERIC_INPUTS, _Z_COLUMNS)
    )
    return f"(WITH fitted AS {FEATURES} SELECT row_id, {z_score_exprs} FROM {features_sql(source, as_of)})"


def _levels_sql(source: str = "purchases") -> str:
    """Build a SQL subquery of each categorical feature's level, as text and as a number, per row of `source`."""
    return f"""(SELECT row_id, 0 AS input_no, 'Gender' AS input_name, gender AS label, NULL::BIGINT AS n FROM {source}
        UNION ALL SELECT row_id, 1, 'High Returns', if(returns > 1, 'True', 'False'), NULL FROM {source}
        UNION ALL SELECT row_id, 2 + known.category_index, product_category, purchase_count::VARCHAR, purchase_count
        FROM (SELECT row_id, customer_id, unnest((SELECT list(product_category) FROM {CATEGORIES})) AS product_category
            FROM {source})
        JOIN {CATEGORIES} known USING (product_category)
        LEFT JOIN {category_cells_sql(source)} USING (customer_id, product_category))"""


_LEVEL_NUMBERS = f"""(SELECT *, (row_number() OVER (ORDER BY input_no, n, label) - 1)::INTEGER AS level_no
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {_levels_sql()}))"""


def _hot_slots_sql(source: str = "purchases") -> str:
    """Build a SQL subquery of one-hot indices per row of `source`, using levels fitted on historical data."""
    return f"""(SELECT row_id, coalesce(list(level_no ORDER BY level_no) FILTER (level_no >= 0), []) AS hot_slots,
            (count(*) - count(level_no))::INTEGER AS unseen_levels
        FROM {_levels_sql(source)} own LEFT JOIN {_LEVEL_NUMBERS} known
            ON own.input_no = known.input_no AND own.label IS NOT DISTINCT FROM known.label GROUP BY row_id)"""


def _vectors_sql(source: str = "purchases", as_of: str = HISTORY_END) -> str:
    """Build a SQL subquery of sparse feature vectors for rows of `source` with no missing numeric features."""
    return f"""(SELECT row_id, [0, 1, 2, 3, 4, 5] || [level_no + 6 FOR level_no IN hot_slots] AS slots,
            [{", ".join(_Z_COLUMNS)}] || [1.0::DOUBLE FOR level_no IN hot_slots] AS slot_values, unseen_levels
        FROM {_z_scores_sql(source, as_of)} JOIN {_hot_slots_sql(source)} USING (row_id)
        WHERE {" + ".join(_Z_COLUMNS)} IS NOT NULL)"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and both targets for every purchase."""
    purchases = read_cleaned_purchases(spark, data_dir)
    return purchase_features(
        purchases, HISTORY_AS_OF, collect_categories(purchases)
    ).drop("quantity")


CUSTOMER_FEATURES_SQL = f"""
SELECT * EXCLUDE (churn, customer_lifetime_value), churn, customer_lifetime_value
FROM {FEATURES} LEFT JOIN {CATEGORY_COUNTS} USING (customer_id)"""


def select_features_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling table: features and targets for purchases with no missing numeric features."""
    purchases = read_cleaned_purchases(spark, data_dir)
    features = purchase_features(
        purchases, HISTORY_AS_OF, collect_categories(purchases)
    )
    return features.where(has_inputs()).drop("customer_id", "quantity")


SELECT_FEATURES_TARGETS_SQL = f"""
SELECT * EXCLUDE (customer_id) FROM ({CUSTOMER_FEATURES_SQL}) WHERE {" + ".join(NUMERIC_INPUTS)} IS NOT NULL"""


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the regressor learns for each purchase: ln(1 + lifetime value), null where that is not defined."""
    clv = F.col("customer_lifetime_value")
    return with_lifetime_value(read_raw_purchases(spark, data_dir)).select(
        "row_id", clv, to_log_scale(clv).alias("log_clv")
    )


LOG_TARGET_SQL = f"""
SELECT row_id, customer_lifetime_value,
    CASE WHEN customer_lifetime_value > -1 THEN ln(1 + customer_lifetime_value) END AS log_clv FROM {FEATURES}"""


def training_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases that the churn or lifetime value model cannot train on, with every reason."""
    return find_unusable_rows(
        purchase_features(read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF)
    )


TRAINING_ROW_VALIDATION_SQL = f"""
SELECT *, reasons = ['clv_too_low'] AS usable_for_churn, reasons = ['bad_churn'] AS usable_for_clv FROM (
    SELECT row_id, f.customer_id, [reason FOR reason IN [
        if(f.customer_id IS NULL, 'no_customer', NULL),
        if(f.customer_age IS NULL, 'no_age', NULL),
        if(f.total_purchase_amount IS NULL, 'no_amount', NULL),
        if(coalesce(quantity, 0) = 0, 'bad_quantity', NULL),
        if(purchase_frequency = 0, 'no_valid_date', NULL),
        if(coalesce(f.churn, 2) NOT IN (0, 1), 'bad_churn', NULL),
        if(customer_lifetime_value <= -1, 'clv_too_low', NULL)] IF reason IS NOT NULL] AS reasons
    FROM {FEATURES} f JOIN purchases USING (row_id))
WHERE len(reasons) > 0"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's features from the customer's earlier purchases only, to avoid data leakage."""
    return with_history(read_cleaned_purchases(spark, data_dir)).drop(
        "product_category"
    )


POINT_IN_TIME_FEATURES_SQL = f"""
SELECT row_id, customer_id, purchase_date, count(*) OVER earlier AS prior_purchases,
    round(coalesce(sum(coalesce(total_purchase_amount, 0) - returns) OVER earlier, 0), 2) AS prior_net_revenue,
    CASE WHEN product_category IS NOT NULL
        THEN rank() OVER (PARTITION BY customer_id, product_category ORDER BY purchase_date) - 1
        END AS prior_same_category,
    {days_between_sql("max(purchase_date) OVER earlier", "purchase_date")} AS days_since_previous
FROM {CLEANED} WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY epoch_us(purchase_date) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of each numeric input with churn and with lifetime value."""
    return target_correlations(
        purchase_features(read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF)
    )


FEATURE_CORRELATIONS_SQL = f"WITH features AS {FEATURES} " + " UNION ALL ".join(
    f"""SELECT '{x}' AS feature_name, '{y}' AS target_name, count(*) AS row_count,
        CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS correlation
    FROM features WHERE {x} + {y} IS NOT NULL"""
    for x in NUMERIC_INPUTS
    for y in TARGET_COLUMNS
)


def _read_history_and_new_purchases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history = read_cleaned_purchases(spark, data_dir)
    return history, get_new_purchases(
        clean_purchases(read_table(spark, data_dir, "purchase_feed")), history
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between historical purchases and new purchases in the feed."""
    return drift(*_read_history_and_new_purchases(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
WITH sides AS (SELECT *, false AS is_new FROM {FEATURES} UNION ALL SELECT *, true FROM {features_sql(NEW_PURCHASES)})
""" + " UNION ALL ".join(
    f"""SELECT '{x}' AS feature_name, count({x}) FILTER (NOT is_new) AS old_count,
        count({x}) FILTER (is_new) AS new_count, avg({x}) FILTER (NOT is_new) AS old_mean,
        avg({x}) FILTER (is_new) AS new_mean,
        (new_mean - old_mean) / nullif(stddev_pop({x}) FILTER (NOT is_new), 0) AS mean_shift,
        (SELECT max(gap) FROM (SELECT abs(
            sum(is_new::INTEGER) OVER (ORDER BY {x}) / nullif(sum(is_new::INTEGER) OVER (), 0)
            - sum(1 - is_new::INTEGER) OVER (ORDER BY {x}) / nullif(sum(1 - is_new::INTEGER) OVER (), 0)) AS gap
            FROM sides WHERE {x} IS NOT NULL)) AS ks_distance
    FROM sides"""
    for x in (
        "customer_age",
        "total_purchase_amount",
        "returns",
        "revenue_per_purchase",
    )
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the six numeric features of every purchase to z-scores."""
    features = purchase_features(read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF)
    inputs = materialise(features.select("row_id", *NUMERIC_INPUTS))
    return inputs.select("row_id", *Scaling.fit(inputs).z_scores()).toDF(
        "row_id", *_Z_COLUMNS
    )


STANDARD_SCALE_SQL = f"FROM {_z_scores_sql()}"


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's one-hot indices for gender, high returns and each category count."""
    purchases = read_cleaned_purchases(spark, data_dir)
    categories = collect_categories(purchases)
    features = purchase_features(purchases, HISTORY_AS_OF, categories)
    inputs = materialise(
        features.select("row_id", "gender", "high_returns", "category_counts")
    )
    levels = fit_levels(inputs, categories)
    slot_count = F.lit(sum(map(len, levels))).alias("slot_count")
    return inputs.select("row_id", level_slots(levels).alias("hot_slots"), slot_count)


ONE_HOT_ENCODE_SQL = f"""
SELECT row_id, hot_slots, (SELECT count(*) FROM {_LEVEL_NUMBERS})::INTEGER AS slot_count FROM {_hot_slots_sql()}"""


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name and display label for each feature vector index."""
    return build_history_features(spark, data_dir)[1].slot_names(spark)


FEATURE_NAMES_SQL = f"""
SELECT unnest(range(6))::INTEGER AS feature_index, 'num__' || unnest(labels) AS feature_name,
    unnest(labels) AS feature_label FROM (SELECT {list(NUMERIC_INPUTS.values())} AS labels)
UNION ALL SELECT level_no + 6, 'cat__' || base, if(contains(base, 'Gender'), base, base || ' Purchases')
FROM (SELECT level_no, input_name || '_' || coalesce(label, 'nan') AS base FROM {_LEVEL_NUMBERS})"""


def feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each feature vector index."""
    return feature_names(spark, data_dir).drop("feature_name")


FEATURE_LABELS_SQL = f"SELECT feature_index, feature_label FROM ({FEATURE_NAMES_SQL})"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble sparse vectors for purchases with no missing numeric features; save the fitted encoding for reuse."""
    features, encoding = build_history_features(spark, data_dir)
    encoding.save(spark, scratch_folder(spark, "encoding"))
    slot_count = F.lit(encoding.slot_count).alias("slot_count")
    return encoding.encode(features.where(has_inputs())).select(
        "row_id", slot_count, "slots", "slot_values"
    )


ASSEMBLE_FEATURES_SQL = f"""
SELECT row_id, (SELECT 6 + count(*) FROM {_LEVEL_NUMBERS})::INTEGER AS slot_count, slots, slot_values
FROM {_vectors_sql()}"""


def densify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vectors as dense arrays, for tools that do not support sparse vectors."""
    features, encoding = build_history_features(spark, data_dir)
    return encoding.encode(features.where(has_inputs())).select(
        "row_id", encoding.dense_values().alias("dense_values")
    )


DENSIFY_FEATURES_SQL = f"""
SELECT row_id, [coalesce(slot_values[list_position(slots, slot)], 0) FOR slot IN range(slot_count)] AS dense_values
FROM ({ASSEMBLE_FEATURES_SQL})"""


def encode_new_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed's new purchases with the saved encoding fitted on historical data, and count unseen levels."""
    path = scratch_folder(spark, "encoding")
    build_history_features(spark, data_dir)[1].save(spark, path)
    encoding = Encoding.load(spark, path)
    features = new_purchase_features(
        *_read_history_and_new_purchases(spark, data_dir),
        FEED_AS_OF,
        encoding.categories,
    )
    return encoding.encode(features.where(has_inputs())).select(
        "row_id", "slots", "slot_values", "unseen_levels"
    )


ENCODE_NEW_PURCHASES_SQL = f"""
FROM {_vectors_sql(ALL_PURCHASES, FEED_END)} WHERE row_id NOT IN (SELECT row_id FROM purchases)"""
