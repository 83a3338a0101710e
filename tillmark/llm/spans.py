"""Column expressions over arrays of spans: structs with a 0-based `start`, an exclusive `end` and optional `kind`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEGMENT_CHARACTERS = 512


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent `start`/`end` intervals into a sorted `spans` array per document `key`."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_run = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        spans.select(key, "start", "end")
        .distinct()
        .withColumn("opens", starts_new_run)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span in the text with `mask`. Spans must be sorted, disjoint and measured in code points.

    `substring` scans from the start of the string, so the text is split into short segments once and each gap between
    spans is read only from the segments it overlaps. This keeps the cost linear regardless of the number of spans.
    """
    gap_starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    gap_ends = F.array_append(spans["start"], F.length(text).cast("long"))

    def join_gaps(segments: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            indices = F.sequence(
                (start / _SEGMENT_CHARACTERS).cast("int"),
                (end / _SEGMENT_CHARACTERS).cast("int"),
            )
            enclosing_text = F.array_join(
                F.transform(indices, lambda index: F.get(segments, index)), ""
            )
            return F.substring(
                enclosing_text, start % _SEGMENT_CHARACTERS + 1, end - start
            )

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), mask)

    # Wrap the segments in a single-element array so they are evaluated only once.
    text_segments = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_SEGMENT_CHARACTERS}}}"), 0
    )
    return F.transform(F.array(text_segments), join_gaps)[0]


def span_report(doc_spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Summarize each document's sorted `spans`, where `is_base` marks those produced by the base rules.

    Returns `doc_id`, the base span count for each kind, `base_sha256`, and `spans` formatted as `kind:start:end,...`.
    The digest is computed over the base spans in the same format.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *map(count_base_spans, kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
