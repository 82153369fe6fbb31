"""Find credentials in texts and tell live-looking ones from examples that everybody copies.

A candidate is a credential-like string.  Its hash is counted over the whole
corpus: one that several owners or many repositories have is an example or a
default; one that only its owner has, in few places, may be live.  Everything runs in Spark's own expressions,
and only hashes of the credentials are ever written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise.llm.shared import hot_values, join_salted, stored

COPIED_OWNERS = 3  # a value that this many owners have is widely copied
COPIED_REPOSITORIES = 10  # so is one in this many repositories, even if they have a single owner


@dataclass(frozen=True)
class Kind:
    """``pattern`` finds candidates; group ``value`` must have at least ``least`` characters."""

    name: str
    pattern: str
    least: int
    value: int = 0


ALWAYS = (
    Kind(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        6,
        2,
    ),
    # The shortest accepted length stands in the pattern, so that shorter runs cost nothing.
    Kind("access", "AKIA[A-Z0-9]{16,}", 20),
    Kind("hex", "[0-9a-f]{24,}", 24),
)
# Key formats of well-known services; reported only if no one else has the value.
IF_LIVE = (Kind("service", "(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", 20),)


def candidates(text: Column, number: int, kind: Kind) -> Column:
    """An array with, for each match, its place, the text before it, its length, and the hash of its value."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value)) if kind.value else found
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), found.alias("match"), values.alias("value"))
    listed = F.transform(
        parts,
        lambda x, at: F.struct(
            F.lit(number).alias("kind"),
            at.alias("place"),
            F.length(x["before"]).alias("before"),
            F.length(x["match"]).alias("length"),
            (F.length(x["value"]) >= kind.least).alias("valid"),
            F.unhex(F.sha2(x["value"], 256)).alias("value"),
        ),
    )
    # The text after the last match comes last and has no match.
    return F.when(F.regexp_like(text, F.lit(kind.pattern)), F.filter(listed, lambda x: x["length"].isNotNull()))


def find_secrets(docs: DataFrame, repository_column: str = "doc_id", owner_column: str = "source") -> DataFrame:
    """Credentials in each text, by kind and place, and how many of them look live.

    Returns ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``; ``base`` (these
    as ``kind:start:end``, comma-joined, by start and then in that order of
    kinds); ``spans`` (the same with live-looking service keys added);
    ``n_live`` and ``n_copied`` (credentials that are not widely copied, and
    those that at least ``COPIED_OWNERS`` owners or ``COPIED_REPOSITORIES``
    repositories have); ``spread`` (for each of ``spans``, how many
    ``repositories:owners`` have its value).  Places count code points; the
    end is exclusive.

    Null texts are empty and have no credentials.  A missing repository or
    owner counts as none.  Repeated rows each give a row.  An empty table
    gives no rows; other columns are not looked at.
    """
    kinds = (*ALWAYS, *IF_LIVE)
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col(repository_column).cast("string").alias("repository"),
        F.col(owner_column).cast("string").alias("owner"),
        *[candidates(text, n, kind).alias(kind.name) for n, kind in enumerate(kinds)],
    )
    none = F.array().cast(scanned.schema["assign"].dataType)
    listed = [F.coalesce(kind.name, none) for kind in kinds]
    scanned = stored(scanned.select("row", "doc_id", "repository", "owner", F.concat(*listed).alias("found")), "secret-candidates")

    upto = Window.partitionBy("row", "kind").orderBy("place")
    spans = (
        scanned.where(F.size("found") > 0)
        .select("row", "repository", "owner", F.inline("found"))
        .withColumn("end", F.sum(F.col("before") + F.col("length")).over(upto))
        .where("valid")
        .select("row", "repository", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value")
    )
    spans = stored(spans, "secret-spans")
    spread = spans.groupBy("value").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )
    spans = join_salted(spans, spread, "value", "row", hot_values(spans, "value"))
    live = (F.col("owners") < COPIED_OWNERS) & (F.col("repositories") < COPIED_REPOSITORIES)
    spans = spans.withColumn("live", live).where((F.col("kind") < len(ALWAYS)) | F.col("live"))

    in_order = F.array_sort(F.collect_list(F.struct("start", "kind", "end", "repositories", "owners")))
    by_row = spans.groupBy("row").agg(
        in_order.alias("found"),
        *[F.count_if(F.col("kind") == n).alias(f"n_{kind.name}") for n, kind in enumerate(ALWAYS)],
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_copied"),
    )
    names = F.array(*[F.lit(kind.name) for kind in kinds])

    def joined(spans: Column, parts: Callable[[Column], list[Column]]) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda x: F.concat_ws(":", *parts(x))), ","), F.lit(""))

    def place(x: Column) -> list[Column]:
        return [F.get(names, x["kind"]), x["start"], x["end"]]

    counts = [f"n_{kind.name}" for kind in ALWAYS]
    return scanned.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in counts],
        joined(F.filter("found", lambda x: x["kind"] < len(ALWAYS)), place).alias("base"),
        joined(F.col("found"), place).alias("spans"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_live", "n_copied")],
        joined(F.col("found"), lambda x: [x["repositories"], x["owners"]]).alias("spread"),
    )
