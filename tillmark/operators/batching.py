"""Split a backlog into batches that commit independently, so an interrupted run loses little work."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    backlog: DataFrame, order_col: Column, max_batches: int
) -> list[DataFrame]:
    """Split rows into up to `max_batches` batches of similar size, ordered by the non-null numeric `order_col`."""
    if max_batches < 2:
        return [backlog]
    quantiles = [index / max_batches for index in range(1, max_batches)]
    bounds = sorted(
        set(backlog.agg(F.percentile_approx(order_col, quantiles)).first()[0] or [])
    )
    if not bounds:
        return [backlog]
    inner_ranges = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        backlog.where(condition)
        for condition in (order_col <= bounds[0], *inner_ranges, order_col > bounds[-1])
    ]
