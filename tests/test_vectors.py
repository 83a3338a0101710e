"""Feature vectors stay sparse unless explicitly densified."""

from pyspark.ml.linalg import SparseVector

from tillmark.operators.encoding import Encoding, Scaling
from tillmark.session import create_local_df


def test_feature_vector_is_sparse_and_can_be_densified(spark):
    encoding = Encoding([], Scaling({}, {}), [list(range(4))])
    df = create_local_df(
        spark,
        [([0, 3, 8], [-1.5, 0.0, 1.0])],
        "slots array<int>, slot_values array<double>",
    )
    vector, dense_values = (
        encoding.with_vector(df).select("features", encoding.dense_values()).first()
    )
    assert isinstance(vector, SparseVector) and vector.indices.tolist() == [0, 3, 8]
    assert dense_values == [-1.5, 0, 0, 0, 0, 0, 0, 0, 1, 0]
