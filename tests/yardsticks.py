"""Naive reference implementations for verifying the library's distributed computations."""

import numpy as np
import pandas as pd

from tests.comparing import run_sql
from tillmark.queries.features import DENSIFY_FEATURES_SQL, SELECT_FEATURES_TARGETS_SQL


def area_under_roc(actual: pd.Series, score: pd.Series) -> float:
    is_positive = actual == 1
    return (score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def rank_correlation(left: pd.Series, right: pd.Series) -> float:
    return left.rank().corr(right.rank())


def load_complete_rows(data_dir: str) -> pd.DataFrame:
    """Load the feature rows with no missing numeric inputs, indexed by `row_id`."""
    query = f"SELECT f.*, customer_id FROM ({SELECT_FEATURES_TARGETS_SQL}) f JOIN purchases USING (row_id)"
    return run_sql(query, data_dir).to_pandas().set_index("row_id").sort_index()


def load_dense_vectors(data_dir: str, churn: int) -> pd.DataFrame:
    """Load the dense vectors for one churn class, with one column per feature slot, indexed by `row_id`."""
    query = f"FROM ({DENSIFY_FEATURES_SQL}) SEMI JOIN (FROM purchases WHERE churn = {churn}) USING (row_id)"
    vectors_pdf = run_sql(query, data_dir).to_pandas()
    return pd.DataFrame(
        np.stack(vectors_pdf.dense_values), vectors_pdf.row_id
    ).sort_index()


def brute_force_knn(vectors: pd.DataFrame, row_ids, k: int = 5) -> list[tuple]:
    """Return (row_id, rank, neighbour_row_id, distance) for the exact `k` nearest neighbours of each given row."""
    matrix = vectors.to_numpy()
    ids = vectors.index.to_numpy()
    neighbours = []
    for row_id in row_ids:
        distances = np.linalg.norm(matrix - vectors.loc[row_id].to_numpy(), axis=1)
        nearest_indices = [
            idx
            for idx in np.lexsort((ids, distances.round(6)))[: k + 1]
            if ids[idx] != row_id
        ]
        neighbours += [
            (row_id, rank, int(ids[idx]), float(distances[idx]))
            for rank, idx in enumerate(nearest_indices[:k], 1)
        ]
    return neighbours
