"""Main text extraction by site template removal.

Content repeated across a site's pages is boilerplate, regardless of its markup. Every element subtree is hashed, the
hashes are counted per host, and subtrees that recur across many of a host's pages are removed. Boilerplate that varies
between pages, such as ads and comments, is detected by its markup instead.

Pages are read twice so that only hashes are shuffled for the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.page_outline import ContentZone, parse_outline
from tillmark.llm.runtime import broadcast_if_small, map_batches, map_texts, text_chunks
from tillmark.session import store

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
_SECTION_PATTERN = r"//[^/?#]*/([^/?#]*)/"

# The start tags of these elements, including their language and class attributes, distinguish a site's layouts.
_LAYOUT_TAGS = ("html", "body", "main", "article")


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum number and share of a group's distinct pages that must contain a subtree for it to count as template.

    Pages are grouped by host, by page kind within a host (text inside an `article` element or not), and into subgroups
    of a kind that share a first path segment or a layout. Subgroups must also meet `part_pages`, since a small one may
    consist of versions of the same text. Outside articles, reaching `many_pages` is sufficient regardless of share.
    Thresholds are stricter inside articles, because authors also repeat sentences.
    """

    pages: int = 3
    share: float = 0.5
    article_pages: int = 10
    article_share: float = 0.8
    part_pages: int = 10
    many_pages: int = 100


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    html = F.col("html").cast("string")
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    host_hash = F.when(F.isnotnull(host), F.xxhash64(host))
    return pages.select(
        "page_id",
        url,
        host_hash.alias("host"),
        html,
        F.xxhash64("page_id", url, html).alias("page"),
    )


def _layout_hash() -> Column:
    """Hash the page's layout tags. Names containing digits, such as `post-17`, are page-specific and are ignored."""
    tags = [
        F.regexp_extract("html", rf"(?i)<{tag}(?=[\s>])[^<>]*+", 0)
        for tag in _LAYOUT_TAGS
    ]
    return F.xxhash64(
        F.regexp_replace(F.concat(*tags), r"(?<![\w-])[A-Za-z_-]*+[0-9][\w-]*+", "")
    )


def _extract_subtrees(chunk: pa.Array) -> list[list]:
    outlines = [parse_outline(page) for page in chunk.to_pylist()]
    in_article = [outline.zone == ContentZone.ARTICLE for outline in outlines]
    return [
        in_article,
        [sorted({digest for digest, _, _ in outline.subtrees}) for outline in outlines],
    ]


def page_subtrees(pages: DataFrame) -> DataFrame:
    """Materialize `in_article` and the `section`, `layout` and `subtrees` hashes per `page` with text and a `host`."""
    section = F.xxhash64(F.regexp_extract("url", _SECTION_PATTERN, 1))
    with_host = _with_host(pages).dropna(subset="host")
    keyed_pages = with_host.select(
        "page", "host", section.alias("section"), _layout_hash().alias("layout"), "html"
    )
    parsed_pages = map_texts(
        keyed_pages,
        _extract_subtrees,
        "in_article boolean, subtrees array<long>",
        column="html",
    )
    return store(parsed_pages.where("size(subtrees) > 0"), "page-subtrees")


def _explode_subtrees(df: DataFrame) -> DataFrame:
    return df.withColumn("subtree", F.explode("subtrees")).drop("subtrees")


def _explode_groups(df: DataFrame) -> DataFrame:
    """Emit each row once per `group` its page belongs to. `is_part` flags the section and layout subgroups."""
    grouping_sets = [
        [],
        ["in_article"],
        ["in_article", "section"],
        ["in_article", "layout"],
    ]
    groups = [
        F.struct(
            F.xxhash64(F.lit(level), "host", *keys).alias("group"),
            F.lit(len(keys) > 1).alias("is_part"),
        )
        for level, keys in enumerate(grouping_sets)
    ]
    return df.select("*", F.inline(F.array(*groups)))


def find_templates(
    parsed_pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each template `subtree` per `host` and page kind (`in_article`), given the output of `page_subtrees`.

    Duplicate pages count once. Counts are pre-aggregated before the shuffle, so a dominant host does not cause skew.
    """
    grouped = parsed_pages.groupBy("host", "in_article", "subtrees")
    deduped = store(
        grouped.agg(F.min("section").alias("section"), F.min("layout").alias("layout")),
        "subtrees",
    )
    by_subtree = _explode_groups(_explode_subtrees(deduped)).groupBy(
        "host", "subtree", "group", "is_part"
    )
    kinds = F.array_distinct(F.array(F.min("in_article"), F.max("in_article")))
    counts = by_subtree.agg(
        F.count("*").alias("count"), kinds.alias("kinds")
    ).withColumn("in_article", F.explode("kinds"))

    count = F.col("count")
    in_article = F.col("in_article")
    min_pages = F.when(in_article, thresholds.article_pages).otherwise(thresholds.pages)
    min_pages = F.greatest(min_pages, F.when(F.col("is_part"), thresholds.part_pages))
    min_share = F.when(in_article, thresholds.article_share).otherwise(thresholds.share)
    recurring = store(
        counts.drop("kinds").where(count >= min_pages), "recurring-subtrees"
    )
    group_sizes = store(
        _explode_groups(deduped).groupBy("group").agg(F.count("*").alias("pages")),
        "group-sizes",
    )
    is_template = (count >= min_share * F.col("pages")) | (
        ~in_article & (count >= thresholds.many_pages)
    )
    return (
        recurring.join(group_sizes, "group")
        .where(is_template)
        .select("host", "subtree", "in_article")
        .distinct()
    )


def _strip_template(page: str, template: set[int]) -> str:
    _, blocks, subtrees = parse_outline(page)
    keep_mask = np.ones(len(blocks), bool)
    for digest, start, end in subtrees:
        if digest in template:
            keep_mask[start:end] = False
    return " ".join(
        block for block, keep in zip(blocks, keep_mask, strict=True) if keep
    )


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for every input row of `page_id`, `url` and `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a single space.
    Null or empty HTML yields empty text, and unclosed elements end with their parent. No template is detected for pages
    whose URL has no host or whose host has few pages; these are cleaned based on markup alone.
    """
    parsed = page_subtrees(pages)
    templates = store(find_templates(parsed, thresholds), "templates")
    matches = _explode_subtrees(parsed).join(
        broadcast_if_small(templates, templates.count()), templates.columns
    )
    # Attach only the template subtrees that occur on each page, however large the host's template is.
    page_templates = store(
        matches.groupBy("page").agg(F.collect_set("subtree").alias("template")),
        "page-templates",
    )
    n_entries = page_templates.agg(F.sum(F.size("template"))).first()[0] or 0

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, rows in text_chunks(batches, "html"):
            template_sets = (
                set(template or ()) for template in rows["template"].to_pylist()
            )
            yield [
                rows["page_id"],
                rows["url"],
                list(map(_strip_template, chunk.to_pylist(), template_sets)),
            ]

    joined = (
        _with_host(pages)
        .drop("host")
        .join(broadcast_if_small(page_templates, n_entries), "page", "left")
    )
    schema = joined.select("page_id", "url", F.col("html").alias("text")).schema
    return map_batches(joined, extract_text, schema.toNullable())
