"""Finding credentials, and telling copied examples from live ones by who holds them. Built-in functions only.

A key from a tutorial turns up under many owners, while a leaked one stays with its owner. So the hash of every
candidate is counted by distinct repositories and owners across the corpus. The secrets themselves are neither
shuffled nor stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.runtime import broadcast_if_small, row_key
from tillmark.llm.spans import mask_spans, merge_spans
from tillmark.session import store


@dataclass(frozen=True)
class Rule:
    """A kind of credential. The whole match is reported; its `group` is the secret, of `min_length` or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that say where a document comes from, and how far a live credential may have spread.

    A value is an example if more than `max_owners` hold it, or if several hold it in more than `max_repositories`.
    """

    owner: str = "source"
    repository: str = "doc_id"
    max_owners: int = 2
    max_repositories: int = 20


# Matches of these are always reported.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# These match too much to be trusted alone: well-known token prefixes, passwords in addresses, and long opaque strings.
EXTENDED_RULES = (
    Rule(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    Rule("url", r"://[^\s:/@]++:([^\s/@]++)@", 1, 8),
    Rule("opaque", r"(?<![\w+/-])[\w+/-]{24,}+={0,2}"),
)

_RULES = BASE_RULES + EXTENDED_RULES

# What people write where a secret should go.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{6}|0{8}|12345678"
)
_MIN_DISTINCT_CHARACTERS = 7

# Random strings go from lower case to a capital or a digit every few characters; names and paths seldom do.
_CASE_CHANGE_PATTERN = r"[a-z][A-Z0-9]|[0-9][A-Z]"
_MAX_CHARACTERS_PER_CHANGE = 8


def _is_likely_live(secret: Column, rule: Rule) -> Column:
    varied = F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    plausible = varied & ~secret.rlike(_PLACEHOLDER_PATTERN)
    if rule.kind != "opaque":
        return plausible
    restless = F.regexp_count(
        secret, F.lit(_CASE_CHANGE_PATTERN)
    ) * _MAX_CHARACTERS_PER_CHANGE >= F.length(secret)
    return secret.rlike("[0-9]") & secret.rlike("[A-Z]") & restless & plausible


def _find_rule_matches(text: Column, number: int) -> Column:
    """A rule's leftmost non-overlapping matches, each with the distance from the end of the last one to its own."""
    rule = _RULES[number]

    def describe(pair: Column, index: Column) -> Column:
        secret = (
            F.regexp_extract(pair.match, rule.pattern, rule.group)
            if rule.group
            else pair.match
        )
        return F.struct(
            F.lit(number).alias("rule"),
            index.alias("index"),
            (F.length(pair.gap) + F.length(pair.match)).alias("advance"),
            F.length(pair.match).alias("length"),
            F.when(
                F.length(secret) >= rule.min_length, F.unhex(F.sha2(secret, 256))
            ).alias("secret_hash"),
            _is_likely_live(secret, rule).alias("looks_live"),
        )

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(found))
        return F.transform(
            F.arrays_zip(found.alias("match"), gaps.alias("gap")), describe
        )

    # Passing the matches through an array of one evaluates them once, and splits only the texts that have any.
    found = F.array(F.regexp_extract_all(text, F.lit(rule.pattern), 0))
    return F.flatten(
        F.transform(F.filter(found, lambda matches: F.size(matches) > 0), locate)
    )


def _scan_documents(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """The one pass over the texts: a narrow row for each document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = docs.select(
        row_key().alias("row_key"),
        F.xxhash64(F.col(ownership.owner).cast("string")).alias("owner"),
        F.xxhash64(F.col(ownership.repository).cast("string")).alias("repository"),
        F.concat(
            *(_find_rule_matches(text, number) for number in range(len(_RULES)))
        ).alias("matches"),
    )
    return store(scanned, "secret-matches")


def _classify_candidates(scanned: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """One row per candidate in a distinct document, with its place, its spread and the verdict."""
    matches = scanned.select("row_key", "owner", "repository", F.inline("matches"))
    is_candidate = F.isnotnull("secret_hash")
    spread = (
        matches.where(is_candidate)
        .select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash")
        .agg(
            F.count("*").alias("n_repositories"),
            F.count_distinct("owner").alias("n_owners"),
        )
    )
    end = F.sum("advance").over(Window.partitionBy("row_key", "rule").orderBy("index"))
    placed = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", end)
        .where(is_candidate)
    )

    owners = F.col("n_owners")
    repositories = F.col("n_repositories")
    copied = (owners > ownership.max_owners) | (
        (owners > 1) & (repositories > ownership.max_repositories)
    )
    return placed.join(store(spread, "secret-spread"), "secret_hash").select(
        "row_key",
        (F.col("end") - F.col("length")).alias("start"),
        "rule",
        "end",
        F.lit([rule.kind for rule in _RULES])[F.col("rule")].alias("kind"),
        (F.col("rule") < len(BASE_RULES)).alias("is_base"),
        F.when(copied, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
        .alias("verdict"),
        "n_repositories",
        "n_owners",
    )


def _select_findings(scanned: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """The base matches, and the live wide ones that no other finding covers already."""
    judged = _classify_candidates(scanned, ownership).where(
        F.col("is_base") | (F.col("verdict") == "live")
    )
    widest_first = Window.partitionBy("row_key").orderBy("start", F.desc("end"), "rule")
    reached = F.max("end").over(widest_first.rowsBetween(Window.unboundedPreceding, -1))
    adds = F.col("is_base") | (F.col("end") > F.coalesce(reached, F.lit(0)))
    return judged.withColumn("adds", adds).where("adds").drop("adds")


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """`doc_id` and the `spans` of every row, by start and then in the order of the rules.

    A span has `kind`, `start` and `end` in code points, `is_base`, the `n_repositories` and `n_owners` that hold its
    value, and a `verdict`: `example` if it is widely copied, else `live` if it looks random, else `placeholder`.
    Matches of `BASE_RULES` are reported whatever the verdict, those of `WIDE_RULES` only if they are live.

    A null or empty text has no spans. Null counts as one more owner or repository, and a repository belongs to its
    owner. Repeated rows each get the same spans and do not widen a value's spread.
    """
    scanned = _scan_documents(docs, ownership)
    findings = _select_findings(scanned, ownership)
    in_order = F.sort_array(F.collect_list(F.struct(*findings.drop("row_key").columns)))
    found = findings.groupBy("row_key").agg(
        F.transform(in_order, lambda span: span.dropFields("rule")).alias("spans")
    )
    joined = scanned.select("row_key").join(store(found, "secrets"), "row_key", "left")
    return joined.select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """All rows and columns, with `mask` in place of what `find_secrets` reports; overlapping spans get one mask.

    Where a text changes, so does `n_chars`, if there is such a column. A null text stays null.
    """
    found = store(
        merge_spans(
            _select_findings(_scan_documents(docs, ownership), ownership), "row_key"
        ),
        "secrets",
    )
    entries = found.agg(F.sum(F.size("spans"))).first()[0] or 0
    # The documents travel as one struct, so that their column names cannot clash with those of the findings.
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("doc"))
    joined = keyed.join(broadcast_if_small(found, entries), "row_key", "left")

    text = mask_spans(F.col("doc.text").cast("string"), F.col("spans"), mask)
    changes = {"text": text, "n_chars": F.length(text)}
    doc = F.col("doc")
    for name in changes.keys() & set(docs.columns):
        doc = doc.withField(
            name, F.when(F.isnull("spans"), F.col("doc")[name]).otherwise(changes[name])
        )
    return joined.select(doc.alias("doc")).select("doc.*")
