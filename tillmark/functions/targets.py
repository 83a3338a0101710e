"""Target transforms that convert customer lifetime value (CLV) to and from the regressor's log scale."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.settings import MAX_CLV


def to_log_scale(clv: Column) -> Column:
    """Return ln(1 + clv), or null if `clv` is -1 or less."""
    return F.log1p(clv)


def exceeds_cap(log_value: Column, max_clv: float = MAX_CLV) -> Column:
    """Check whether a log-scale prediction exceeds the cap, returning false for null."""
    return F.coalesce(log_value > math.log1p(max_clv), F.lit(False))


def cap_log(log_value: Column, max_clv: float = MAX_CLV) -> Column:
    """Apply an upper bound to a log-scale prediction. Preserves nulls, which `least` would replace with the cap."""
    return F.when(exceeds_cap(log_value, max_clv), math.log1p(max_clv)).otherwise(
        log_value
    )


def from_log_scale(log_value: Column, max_clv: float = MAX_CLV) -> Column:
    """Convert a log-scale prediction back to CLV. Capping after `expm1` makes capped values exactly `max_clv`."""
    clv = F.expm1(log_value)
    return F.when(clv > max_clv, float(max_clv)).otherwise(clv)


def residual() -> Column:
    """Actual less predicted lifetime value."""
    return (F.col("actual_clv") - F.col("predicted_clv")).alias("residual")
