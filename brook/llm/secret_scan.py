"""Secrets in texts, told apart by who owns copies of them.

Candidates are found by pattern. What a string looks like doesn't tell a working credential from an
example that half the world has copied out of a manual, but who holds it does: the hashes of all
candidates are counted by distinct owners and repositories over the whole corpus. A value that many
owners hold, or that one owner has copied into many repositories, is an example; one that a single owner
holds in few repositories looks live. Long random-looking strings without a keyword beside them are
reported only if they look live.

Built-in expressions only. Texts never leave the first stage: what is shuffled are hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.llm.frames import freeze

#: Kind, pattern, the group that holds the value, and the least length of that value.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Strings of 24 characters or more with a digit, a capital and a small letter among them.
RANDOM = (
    "random",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{24})(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]+",
    0,
    24,
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"

#: From so many owners or so many repositories on, a value is an example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 10


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of ``pattern`` as ``SPANS``, leftmost first; those with too short a value are dropped.

    A match starts after all gaps and matches before it, whose lengths count code points.
    """

    def sum_of(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

    def spans(found: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            start = sum_of(F.slice(found["gaps"], F.lit(1), i + 1)) + sum_of(F.slice(found["lengths"], F.lit(1), i))
            return F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                (start + F.get(found["lengths"], i)).alias("end"),
                F.when(F.length(value) >= least, F.sha2(value, 256)).alias("value"),
            )

        return F.filter(F.transform(found["values"], span), lambda s: s["value"].isNotNull())

    found = F.struct(
        F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gaps"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x)).alias("lengths"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"),
    )
    # One array element, so that ``found`` is computed once for each text and not for each match.
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(found), spans), F.lit(0))).otherwise(
        F.array().cast(SPANS)
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """A row for each row of ``docs`` with the secrets in its whole text.

    - ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``: spans found by each pattern;
    - ``base_spans``: those spans as ``kind:start:end`` in code points, end exclusive, by start and then
      in the order of ``PATTERNS``, joined by commas;
    - ``spans``: the same with the random-looking strings that look live and that no pattern found;
    - ``n_example``: spans whose value ``example_owners`` or more hold, or ``example_repositories`` or more contain;
      ``n_live``: other spans whose value a single owner holds;
    - ``most_repositories``: in how many repositories the most widespread of these values is.

    A null text has no secrets; rows with a null owner count as one owner, those with a null repository
    as one repository. Repeated rows each get their own result. Other columns of ``docs`` are not returned.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = (*PATTERNS, RANDOM)
    found = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        F.col(doc_id).alias("doc_id"),
        F.struct(F.col(owner).alias("x")).alias("_owner"),
        F.struct(F.col(repository).alias("x")).alias("_repository"),
        *[_matches(body, rank, *kind).alias(f"_{kind[0]}") for rank, kind in enumerate(kinds)],
    )
    base = F.array_sort(F.concat(*[F.col(f"_{kind[0]}") for kind in PATTERNS]))
    apart = F.filter(
        f"_{RANDOM[0]}",
        lambda r: ~F.exists("_base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])),
    )
    rows = freeze(found.withColumn("_base", base).withColumn("_more", apart), "secrets")

    held = rows.select(
        "_row", "_owner", "_repository", F.explode(F.concat("_base", "_more")).alias("_span")
    ).withColumn("_value", F.col("_span.value"))
    owners = (
        held.groupBy("_value", "_owner", "_repository")
        .agg(F.lit(1))
        .groupBy("_value", "_owner")
        .agg(F.count(F.lit(1)).alias("_repositories"))
        .groupBy("_value")
        .agg(F.count(F.lit(1)).alias("_owners"), F.sum("_repositories").alias("_repositories"))
    )
    example = (F.col("_owners") >= example_owners) | (F.col("_repositories") >= example_repositories)
    live = (F.col("_owners") == 1) & ~example
    judged = (
        held.join(owners, "_value")
        .groupBy("_row")
        .agg(
            F.collect_list(F.when((F.col("_span.kind") == RANDOM[0]) & live, F.col("_span"))).alias("_added"),
            F.count_if(live).alias("n_live"),
            F.count_if(example).alias("n_example"),
            F.max("_repositories").alias("most_repositories"),
        )
    )
    return rows.join(judged, "_row", "left").select(
        "doc_id",
        *[F.size(f"_{kind[0]}").cast("long").alias(f"n_{kind[0]}") for kind in PATTERNS],
        _listed(F.col("_base")).alias("base_spans"),
        _listed(F.array_sort(F.concat("_base", F.coalesce("_added", F.array().cast(SPANS))))).alias("spans"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example", "most_repositories")],
    )
