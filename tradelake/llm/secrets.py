"""Find secrets in text and tell live-looking ones from widely copied examples.

Three patterns find assignments of passwords and tokens, access keys and long
hexadecimal numbers.  Long strings that mix upper case with several digits are
candidates as well, but most of them are identifiers or examples.  What
tells is who holds a value: an example from a manual stands in the repositories
of many owners, a live credential in those of one.  So the hashes of all
candidate values are counted over the whole corpus by distinct repositories and
owners, and only owner-specific candidates become findings.

Everything is a Spark expression.  A pattern's places follow from the lengths of
its matches and of the text between them, so no text leaves the scan: the rows
that move hold a few numbers for each candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.session import stage

# Patterns by kind, in the order in which findings at one place are listed.  A group holds the value itself.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{14,})",
    "hex": r"([0-9a-f]{16,})",
    "mixed": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[a-z0-9+/_-]*[A-Z])(?=(?:[A-Za-z+/_-]*[0-9]){3})([A-Za-z0-9+/_-]+)",
}
KINDS = list(PATTERNS)
MIXED = KINDS.index("mixed")
LEAST_ASSIGNED = 12  # characters of an assigned value
HOT_SHARE = 10_000  # a value with at least this part of all candidates is hot, so there are no more hot values than this
ADDED = ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_live", "findings")


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind in order: length of the text before it, its own length, hash and length of the value.

    The last entry stands for the text after the last match and has no length of its own.
    """
    pattern = PATTERNS[kind]
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def describe(pair: Column) -> Column:
        value = F.regexp_extract(pair["hit"], pattern, 1)
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["hit"]).alias("size"),
            F.xxhash64(value).alias("value"),
            F.length(value).alias("value_size"),
        )

    nothing = F.array().cast("array<struct<kind: int, gap: int, size: int, value: bigint, value_size: int>>")
    return F.when(text.rlike(pattern), F.transform(pairs, describe)).otherwise(nothing)


def _placed(rows: DataFrame) -> DataFrame:
    """One row per candidate with its start and end in the text; mixed strings that touch a base finding are left out."""
    each = rows.select("_row", "_owner", "_repository", F.posexplode("_found").alias("at", "x")).select("*", "x.*").repartition("_row")
    length = F.col("gap") + F.coalesce("size", F.lit(0))
    end = F.sum(length).over(Window.partitionBy("_row", "kind").orderBy("at"))
    # The mixed pattern starts at the front of a run, so the length of its value is that of the match.
    found = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where("size is not null")
    found = found.where((F.col("kind") != KINDS.index("assign")) | (F.col("value_size") >= LEAST_ASSIGNED))
    base = F.col("kind") != MIXED
    places = Window.partitionBy("_row").orderBy("start", "kind")
    before = F.max(F.when(base, F.col("end"))).over(places.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(base, F.col("start"))).over(places.rowsBetween(1, Window.unboundedFollowing))
    touches = (F.coalesce(before, F.lit(-1)) > F.col("start")) | (F.coalesce(after, F.col("end")) < F.col("end"))
    placed = found.withColumn("touches", touches).where(base | ~F.col("touches"))
    return placed.select("_row", "_owner", "_repository", "kind", "start", "end", "value")


def value_owners(candidates: DataFrame) -> DataFrame:
    """In how many repositories and of how many owners each value occurs, and how often; copies combine before they move."""
    held = candidates.groupBy("value", "_owner", "_repository").agg(F.count(F.lit(1)).alias("places"))
    owned = held.groupBy("value", "_owner").agg(F.count(F.lit(1)).alias("repositories"), F.sum("places").alias("places"))
    return owned.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"), F.sum("places").alias("places"))


def _with_owners(candidates: DataFrame, total: int) -> DataFrame:
    """Add the number of owners of each candidate's value; very frequent values do not meet in one task."""
    owners = stage(value_owners(candidates), "secret-owners")
    hot = F.col("places") * HOT_SHARE >= total
    common = candidates.join(F.broadcast(owners.where(hot).select("value", "owners")), "value", "left")
    rest = common.where("owners is null").drop("owners").join(owners.where(~hot).select("value", "owners"), "value")
    return common.where("owners is not null").unionByName(rest)


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 3) -> DataFrame:
    """The rows of ``docs`` with the secrets found in ``text``, which itself is left out.

    A value is owner-specific if fewer than ``example_owners`` owners hold it;
    a null owner or repository counts as one of its own.  Added are n_assign,
    n_access and n_hex, the places of each base pattern (always listed, examples
    included); base_sha256, the hash of their list; spans, the list of all
    findings with owner-specific mixed strings; n_live, how many findings are
    owner-specific; and findings, an array of (start, kind, end, live).  Lists
    are ``kind:start:end`` joined by commas, in order of start and kind; places
    count code points from 0.  Null and empty texts have no findings, repeated
    rows are scanned each, and existing columns of the added names are replaced.
    """
    own = [docs[c] for c in docs.columns if c.lower() not in {"text", *ADDED}]
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(*own).alias("_own"),
        F.xxhash64(docs[owner]).alias("_owner"),
        F.xxhash64(docs[repository]).alias("_repository"),
        F.concat(*[_matches(text, kind) for kind in KINDS]).alias("_found"),
    )
    rows = stage(rows, "secret-candidates")
    candidates, counted = stage(_placed(rows), "secret-places", [F.count(F.lit(1)).alias("total")])
    live = F.col("owners") < example_owners
    spans = _with_owners(candidates, counted["total"]).where((F.col("kind") != MIXED) | live)
    lists = spans.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", live.alias("live")))).alias("findings"))

    names = F.array(*[F.lit(kind) for kind in KINDS])

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    none = F.array().cast("array<struct<start: bigint, kind: int, end: bigint, live: boolean>>")
    result = rows.select("_row", "_own").join(lists, "_row", "left").withColumn("findings", F.coalesce("findings", none))
    return result.select(
        "_own.*",
        *[of_kind(kind).alias(f"n_{KINDS[kind]}") for kind in range(MIXED)],
        F.sha2(listed(F.filter("findings", lambda x: x["kind"] != MIXED)), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda x: x["live"])).cast("long").alias("n_live"),
        F.transform("findings", lambda x: F.struct(x["start"], names[x["kind"]].alias("kind"), x["end"], x["live"])).alias("findings"),
    )
