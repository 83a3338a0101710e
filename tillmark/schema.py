"""Column names, CSV headers and types of the shop's data."""

from collections.abc import Iterable

# Display header and Spark type for every column used in a CSV file or reporting table.
_COLUMNS = {
    "row_id": ("Row ID", "bigint"),
    "customer_id": ("Customer ID", "bigint"),
    "purchase_date": ("Purchase Date", "string"),
    "product_category": ("Product Category", "string"),
    "product_price": ("Product Price", "double"),
    "quantity": ("Quantity", "bigint"),
    "total_purchase_amount": ("Total Purchase Amount", "double"),
    "payment_method": ("Payment Method", "string"),
    "customer_age": ("Customer Age", "bigint"),
    "returns": ("Returns", "double"),
    "customer_name": ("Customer Name", "string"),
    "age": ("Age", "bigint"),
    "gender": ("Gender", "string"),
    "churn": ("Churn", "bigint"),
    "customer_lifetime_value": ("Customer Lifetime Value (CLV)", "double"),
    "age_group": ("Age Group", "string"),
    "actual_churn": ("Actual Churn", "bigint"),
    "predicted_churn": ("Predicted Churn", "bigint"),
    "actual_clv": ("Actual CLV", "double"),
    "predicted_clv": ("Predicted CLV", "double"),
    "residual": ("Residual", "double"),
    "pair_count": ("Pair Count", "bigint"),
}
HEADERS = {name: header for name, (header, _) in _COLUMNS.items()}
TYPES = {name: dtype for name, (_, dtype) in _COLUMNS.items()}

RAW_COLUMNS = (
    "customer_id",
    "purchase_date",
    "product_category",
    "product_price",
    "quantity",
    "total_purchase_amount",
    "payment_method",
    "customer_age",
    "returns",
    "customer_name",
    "age",
    "gender",
    "churn",
)
# `customer_name` is PII, and `age` duplicates `customer_age`.
DROPPED_COLUMNS = ("customer_name", "age")
CLEAN_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in DROPPED_COLUMNS)
PREPARED_COLUMNS = (*CLEAN_COLUMNS, "customer_lifetime_value")
METRICS_COLUMNS = (*PREPARED_COLUMNS, "age_group")
PREDICTION_COLUMNS = (
    "customer_id",
    "actual_churn",
    "predicted_churn",
    "actual_clv",
    "predicted_clv",
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def schema_ddl(columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(f"`{name}` {TYPES[name]}" for name in columns)


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns that are missing from `source`."""
    present = set(actual_columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnsError(f"missing from {source}: {', '.join(missing)}")
