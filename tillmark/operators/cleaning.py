"""Clean raw purchases. Cleaning does not drop or merge rows, or normalise text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import parse_timestamp
from tillmark.operators.joins import unseen
from tillmark.schema import DROPPED_COLUMNS, RAW_COLUMNS, require_columns


def fill_returns(raw_df: DataFrame) -> DataFrame:
    """Fill null `returns` with 0. No other column is filled."""
    return raw_df.fillna({"returns": 0.0})


def drop_sensitive_columns(raw_df: DataFrame) -> DataFrame:
    """Drop the customer name and duplicate age columns. Raise if they are missing, as they may have been renamed."""
    require_columns(raw_df.columns, DROPPED_COLUMNS, "raw purchases")
    return raw_df.drop(*DROPPED_COLUMNS)


def cast_purchase_date(df: DataFrame) -> DataFrame:
    """Parse `purchase_date` as a timestamp. Invalid values become null and are preserved in `unreadable_date`."""
    raw_date = F.col("purchase_date")
    parsed = parse_timestamp(raw_date)
    return df.withColumns(
        {"purchase_date": parsed, "unreadable_date": F.when(parsed.isNull(), raw_date)}
    )


def clean_purchases(raw_df: DataFrame) -> DataFrame:
    """Apply all cleaning steps to a batch or streaming DataFrame. Extra columns pass through unchanged."""
    require_columns(raw_df.columns, RAW_COLUMNS, "raw purchases")
    return cast_purchase_date(drop_sensitive_columns(fill_returns(raw_df)))


def unreadable_dates(cleaned_df: DataFrame, *id_cols: str) -> DataFrame:
    """Return `id_cols` and the raw date string for cleaned purchases whose date failed to parse."""
    return cleaned_df.where(F.col("unreadable_date").isNotNull()).select(
        *id_cols, "unreadable_date"
    )


def get_new_purchases(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return purchases in `feed` but not in `history`, deduplicated by `row_id` and with the columns of `history`."""
    return unseen(
        feed.select(*history.columns).dropDuplicates(["row_id"]), history, "row_id"
    )
