"""Credentials in documents, told apart by how many owners share them.

Three patterns find credentials by their form. A long mixed token without such
a form may be one too; whether it is depends on the corpus. A value that
repositories of several owners hold is an example that people copy, and so is one that stands in very many
repositories of one owner. Any other value looks live, and is reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.lineage import fresh_location

#: Kind, pattern, group that holds the value, and the value's least length.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Tokens of at least 24 characters with a capital, a small letter and a digit, reported when one owner alone has them.
_TOKEN = "[A-Za-z0-9+/_-]"
BARE = (
    "bare",
    f"(?<!{_TOKEN})(?={_TOKEN}{{24}})(?={_TOKEN}*[A-Z])(?={_TOKEN}*[a-z])(?={_TOKEN}*[0-9]){_TOKEN}+",
    0,
    24,
)

#: A value in more repositories than this is an example, whoever owns them.
LIVE_REPOSITORIES = 20


def secret_spans(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The credentials of every document: doc_id, found, n_live, n_copied, one row each.

    ``docs`` needs ``doc_id``, ``text`` and the columns that name a row's
    ``repository`` and ``owner``. ``found`` lists the spans (start, place, kind,
    end, owners, repositories) in order; positions count characters and ``end``
    is exclusive. ``owners`` and ``repositories`` say how many hold the same
    value anywhere in the corpus. ``n_live`` counts spans whose value has one
    owner at most and up to 20 repositories, ``n_copied`` the others.

    A null or empty text has no span. Rows without owner or repository hold
    values that nobody owns. Repeated rows agree, and count once as owners.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = [_spans(text, place, *pattern) for place, pattern in enumerate((*PATTERNS, BARE))]
    rows = docs.select(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.concat(*spans).alias("spans"),
    )
    path = fresh_location(spark, "secret-candidates")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)

    each = rows.select("doc_id", "text_key", "repository", "owner", F.explode("spans").alias("span"))
    holders = each.groupBy("span.value").agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")
    )
    each = each.select("doc_id", "text_key", "span", F.col("span.value").alias("value")).distinct().join(holders, "value")
    full = F.struct("span.start", "span.place", "span.kind", "span.end", "owners", "repositories")
    looks_live = lambda owners, repositories: (owners <= 1) & (repositories <= LIVE_REPOSITORIES)
    formed = F.col("span.kind").isin([k for k, *_ in PATTERNS])
    found = each.where(formed | looks_live(F.col("owners"), F.col("repositories")))
    found = found.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.array_sort(F.collect_list(full)).alias("found")
    )
    live = F.size(F.filter("found", lambda s: looks_live(s["owners"], s["repositories"])))
    return (
        rows.join(found, F.expr("text_key = key AND doc_id <=> id"), "left")
        .withColumn("found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))
        .select("doc_id", _apart("found").alias("found"))
        .select("doc_id", "found", live.cast("long").alias("n_live"), (F.size("found") - live).cast("long").alias("n_copied"))
    )


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _apart(found: str) -> Column:
    """``found`` without the bare tokens that lie in a span of another kind."""
    formed = F.filter(found, lambda s: s["kind"] != BARE[0])
    overlaps = lambda s: F.exists(formed, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return F.filter(found, lambda s: (s["kind"] != BARE[0]) | ~overlaps(s))


def _spans(text: Column, place: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of one pattern with a long enough value, as structs; the values are hashed.

    The text between the matches tells where each one starts.
    """
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.transform(F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"), F.length(m["value"]).alias("long"),
        F.xxhash64(m["value"]).alias("value"),
    ))
    kind_of_span = "struct<start:int,place:int,kind:string,end:int,value:bigint>"
    none = F.array().cast(f"array<{kind_of_span}>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + m["size"]
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end"), m["value"].alias("value"))
        spans = F.when(m["long"] >= least, F.concat(state["spans"], F.array(span.cast(kind_of_span)))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(sizes, start, add)["spans"]).otherwise(none)
