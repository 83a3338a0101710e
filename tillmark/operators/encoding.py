"""Feature vector encoding: z-scores of the numeric inputs, followed by one slot per level of each one-hot input.

MLlib's built-in stages behave differently: its scaler uses the sample standard deviation and fails on nulls, and its
indexer sorts counts as strings. The fitted values here are plain data, applied as column expressions and saved as JSON.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import count

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.arrays import array_literal, sparse_vector, lookup_values
from tillmark.operators.customers import collect_categories
from tillmark.operators.features import NUMERIC_INPUTS, purchase_features
from tillmark.session import collect_at_most, run_concurrently, create_local_df, store
from tillmark.sources import files
from tillmark.sources.versions import VersionedOutput

MAX_LEVELS = 1_000_000
_NULL_LEVEL = -1


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and population standard deviation, ignoring nulls."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] = tuple(NUMERIC_INPUTS)
    ) -> "Scaling":
        """Compute statistics for `columns` in one pass. A constant column gets a standard deviation of exactly 0."""
        means = [F.avg(name) for name in columns]
        stddevs = [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in columns
        ]
        stats = df.agg(F.array(*means), F.array(*stddevs)).first()
        return cls(dict(zip(columns, stats[0])), dict(zip(columns, stats[1])))

    def z_scores(self) -> list[Column]:
        """Return a z-score expression per column. Nulls are preserved, and constant columns map to 0."""
        return [
            (
                (F.col(name) - self.means[name]) / stddev
                if stddev
                else F.when(F.isnotnull(name), 0.0)
            )
            for name, stddev in self.deviations.items()
        ]


def _one_hot_inputs(categories: Sequence[str]) -> list[tuple[Column, str]]:
    """Return the column and data type of each one-hot input. Category counts are categorical, not numeric."""
    counts = [
        (F.col("category_counts")[index], "bigint") for index in range(len(categories))
    ]
    return [(F.col("gender"), "string"), (F.col("high_returns"), "boolean"), *counts]


def fit_levels(features: DataFrame, categories: Sequence[str]) -> list[list]:
    """Collect the distinct values of each one-hot input, sorted ascending with nulls last."""
    inputs = _one_hot_inputs(categories)
    null_fields = {dtype: F.lit(None).cast(dtype).alias(dtype) for _, dtype in inputs}
    structs = F.array(
        *(
            F.struct(*(null_fields | {dtype: value.alias(dtype)}).values())
            for value, dtype in inputs
        )
    )
    levels_df = (
        features.select(F.posexplode(structs).alias("input", "cell"))
        .select("input", "cell.*")
        .distinct()
    )
    levels = [[] for _ in inputs]
    for row in collect_at_most(levels_df, MAX_LEVELS, "one-hot levels"):
        levels[row.input].append(row[inputs[row.input][1]])
    return [
        sorted(values, key=lambda level: (level is None, level)) for values in levels
    ]


def level_slots(levels: Sequence[list], first_slot: int = 0) -> Column:
    """Return the active slot for each one-hot input, omitting inputs whose value is not in `levels`.

    Levels are mapped to integer codes and resolved through lookup tables, so the generated code does not grow with
    the number of categories.
    """
    genders, *other_levels = levels
    # `array_position` is 1-based and returns 0 for an unseen gender.
    gender_code = F.coalesce(
        F.array_position(array_literal(genders, "string"), F.col("gender")),
        F.lit(_NULL_LEVEL),
    )
    counts = F.coalesce(
        "category_counts", array_literal([_NULL_LEVEL] * (len(levels) - 2), "bigint")
    )
    lookup_keys = F.concat(
        F.array(gender_code, F.col("high_returns").cast("bigint")), counts
    )

    level_codes = [
        [None if level is None else index for index, level in enumerate(genders, 1)],
        *other_levels,
    ]
    slots = count(first_slot)
    lookups = [
        {_NULL_LEVEL if level is None else int(level): next(slots) for level in codes}
        for codes in level_codes
    ]
    return F.array_compact(lookup_values(lookups, lookup_keys))


@dataclass(frozen=True)
class Encoding:
    """The fitted state needed to encode a feature row as a vector."""

    categories: list[str]
    scaling: Scaling
    levels: list[list]

    @classmethod
    def fit(cls, features: DataFrame, categories: Sequence[str]) -> "Encoding":
        """Fit the scaling and one-hot levels. Category counts in `features` must follow the order of `categories`."""
        scaling, levels = run_concurrently(
            features.sparkSession,
            lambda: Scaling.fit(features),
            lambda: fit_levels(features, categories),
        )
        return cls(list(categories), scaling, levels)

    @property
    def slot_count(self) -> int:
        """The size of the feature vector."""
        return len(NUMERIC_INPUTS) + sum(map(len, self.levels))

    @property
    def input_names(self) -> list[str]:
        """The display names of the numeric inputs, followed by those of the one-hot inputs."""
        return [*NUMERIC_INPUTS.values(), "Gender", "High Returns", *self.categories]

    @property
    def slot_inputs(self) -> list[int]:
        """For each slot, the index in `input_names` of the input it encodes."""
        widths = [1] * len(NUMERIC_INPUTS) + [
            len(input_levels) for input_levels in self.levels
        ]
        return [index for index, width in enumerate(widths) for _ in range(width)]

    def slot_names(self, spark: SparkSession) -> DataFrame:
        """Return each slot's index, feature name and display label for charts."""
        names = [(f"num__{label}", label) for label in NUMERIC_INPUTS.values()]
        for name, input_levels in zip(
            self.input_names[len(NUMERIC_INPUTS) :], self.levels
        ):
            for level in input_levels:
                base_name = f"{name}_{'nan' if level is None else level}"
                names.append(
                    (
                        f"cat__{base_name}",
                        (
                            base_name
                            if "Gender" in base_name
                            else f"{base_name} Purchases"
                        ),
                    )
                )
        rows = [(index, *pair) for index, pair in enumerate(names)]
        return create_local_df(
            spark, rows, "feature_index int, feature_name string, feature_label string"
        )

    def encode(self, features: DataFrame, strict: bool = False) -> DataFrame:
        """Encode feature rows that have all inputs, in several representations. Spark prunes the unused ones.

        These are `z_scores` with `hot_slots`, `slots` with `slot_values`, and the MLlib vector `features`.
        A level not seen during fitting sets no slot and is counted in `unseen_levels`; with `strict` it fails the job.
        """
        hot_slots = level_slots(self.levels, len(NUMERIC_INPUTS))
        if strict:
            error = F.raise_error(
                F.format_string("level not seen in fitting, in row %d", "row_id")
            )
            hot_slots = F.when(
                F.size(hot_slots) == len(self.levels), hot_slots
            ).otherwise(error)
        encoded_df = features.withColumns(
            {"z_scores": F.array(*self.scaling.z_scores()), "hot_slots": hot_slots}
        )
        sparse_cols = sparse_vector_columns() | {
            "unseen_levels": len(self.levels) - F.size("hot_slots")
        }
        return self.with_vector(encoded_df.withColumns(sparse_cols))

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the MLlib vector column `features`, built from `slots` and `slot_values`."""
        return df.withColumn("features", self._vector()).withMetadata(
            "features", {"ml_attr": {"num_attrs": self.slot_count}}
        )

    def dense_values(self) -> Column:
        """Return the feature vector as a dense array, built from `slots` and `slot_values`."""
        return vector_to_array(self._vector())

    def _vector(self) -> Column:
        return sparse_vector(self.slot_count, F.col("slots"), F.col("slot_values"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this encoding as the latest version at `path`."""
        with VersionedOutput(spark, path).writing() as version_dir:
            files.write_text(
                spark, f"{version_dir}/encoding.json", json.dumps(asdict(self))
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load the latest encoding version from `path`."""
        state = json.loads(
            files.read_text(
                spark, f"{VersionedOutput(spark, path).latest()}/encoding.json"
            )
        )
        return cls(state["categories"], Scaling(**state["scaling"]), state["levels"])


def numeric_slots() -> Column:
    """Return the slot indices of the z-scores."""
    return array_literal(range(len(NUMERIC_INPUTS)), "int")


def sparse_vector_columns() -> dict[str, Column]:
    """Build the `slots` and `slot_values` expressions from `z_scores` and `hot_slots`."""
    return {
        "slots": F.concat(numeric_slots(), "hot_slots"),
        "slot_values": F.concat(
            "z_scores", F.array_repeat(F.lit(1.0), F.size("hot_slots"))
        ),
    }


def build_features_and_encoding(
    purchases: DataFrame, as_of: datetime
) -> tuple[DataFrame, Encoding]:
    """Materialise the feature rows for cleaned purchases and fit an encoding on all of them."""
    categories = collect_categories(purchases)
    features = store(purchase_features(purchases, as_of, categories), "features")
    return features, Encoding.fit(features, categories)
