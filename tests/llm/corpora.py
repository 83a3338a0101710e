"""Small test corpora and helpers for building them. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.session import create_local_df

_SYLLABLES = "ka lo mi ren tu sha vel or né zü pa dri os wen il fa".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` synthetic words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


# Nulls, blanks, duplicate rows, a duplicate id, min and max ids, unusual characters and very long texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "one"),
    (-5, "a repeated row of a few words"),
    (-5, "a repeated row of a few words"),
    (-6, "an id that is used twice"),
    (-6, "for two quite different texts"),
    (None, "a text without any id"),
    (None, None),
    (
        2**63 - 1,
        "Größe ÉTÉ İi nbsp em\u0085nel \x00nul \x1cfs 日本語のテキスト 😀😀 é",
    ),
    (-(2**63), "x" * 70_000),
    (-7, generate_text(7, 90_000)),
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with the rows distributed across several partitions."""
    return create_local_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the given columns, plus columns whose names collide with those that operators use internally."""
    columns = [
        "row_key",
        "row",
        "doc",
        "listed",
        "count",
        "start",
        "end",
        "spans",
        "length",
        "score",
        "label",
        *extra_columns,
    ]
    return docs.withColumns({name: F.lit("extra") for name in columns})


def sorted_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)
