"""Find secrets in texts, and tell live-looking ones from published examples.

Fixed patterns find assignments, access keys and long hex strings. Other
random-looking strings become secrets by who has them: hashes of all candidates
are counted over distinct documents and owners. What many owners share is an
example that was copied around, and so is what one owner has all over; what only
few documents of one owner have looks live. Everything here is Spark's own
functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.stored import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind: (pattern, characters that its value needs at least, the group that is the value)
PATTERNS = {"assign": (ASSIGN, 6, 2), "access": (r"AKIA[A-Z0-9]+", 20, 0), "hex": (r"[0-9a-f]+", 24, 0)}
#: A sign that a text can hold the kind at all; only then are its spans worked out.
SIGNS = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
#: Other candidates: runs of any length from 20 on that mix capitals, small letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+"
CANDIDATE_SIGN = r"[A-Za-z0-9+/_-]{20}"
#: A value with more owners than this is a published example.
LIVE_OWNERS = 1
#: So is a value in more repositories than this, even if they all have one owner.
LIVE_REPOSITORIES = 10


def _matches(text: Column, pattern: str, least: int, group: int) -> Column:
    """All matches of a pattern as structs (start, end, value), in code points."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # The text between matches gives their places: split() and the matches alternate.
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(kept: Column, x: Column) -> Column:
        first = kept["at"] + F.length(x["gap"])
        last = first + F.length(x["whole"])
        match = F.array(F.struct(first.alias("start"), last.alias("end"), x["value"].alias("value")))
        more = F.when(F.length(x["value"]) >= least, F.concat(kept["found"], match)).otherwise(kept["found"])
        return F.struct(F.coalesce(last, first).alias("at"), more.alias("found"))

    return F.aggregate(rows, start, step, lambda x: x["found"])


def _spans(text: Column, kind: str) -> Column:
    """Spans of a kind as structs (start, rank, kind, end, value)."""
    pattern, least, group = PATTERNS.get(kind, (CANDIDATE, 20, 0))
    place = [*PATTERNS, "owned"].index(kind)
    found = F.when(text.rlike(SIGNS.get(kind, CANDIDATE_SIGN)), _matches(text, pattern, least, group))
    as_span = lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("rank"), F.lit(kind).alias("kind"), x["end"].alias("end"), x["value"].alias("value"))
    return F.coalesce(F.transform(found, as_span), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def value_owners(found: DataFrame) -> DataFrame:
    """Per candidate hash: repositories and owners that have it, counted in two steps.

    Rows of one value and owner are summed before they travel, so a value that
    is in every document costs a row a task.
    """
    pairs = found.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return pairs.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(docs: DataFrame, live_owners: int = LIVE_OWNERS, id: str = "doc_id", text: str = "text", owner: str = "source", live_repositories: int = LIVE_REPOSITORIES) -> DataFrame:
    """Per document: id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_example.

    spans lists every secret as kind:start:end in code points, end exclusive,
    by start and kind. Kind "owned" is added by ownership: a random-looking
    string that no fixed pattern covers and that no more than live_owners
    owners have, in no more than live_repositories repositories. n_live and
    n_example split all secrets by the same two counts of their value. Each
    document is a repository of its own; a null owner is one owner.
    Null and empty texts have no secrets; rows that repeat an id are kept, and
    share what is found in any of them by ownership.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(owner).cast("string").alias("owner"))
    body = F.col("text")
    base = F.array_sort(F.concat(*[_spans(body, kind) for kind in PATTERNS]))
    found = rows.select("id", "owner", base.alias("base"), _spans(body, "owned").alias("more"))
    overlaps = lambda x: F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    found = found.withColumn("more", F.filter("more", lambda x: ~overlaps(x)))
    return _with_owners(found, live_owners, live_repositories).withColumnRenamed("id", id)


def _with_owners(found: DataFrame, live_owners: int, live_repositories: int) -> DataFrame:
    found = found.withColumn("row", F.monotonically_increasing_id()).transform(stored)
    each = found.select("row", "owner", F.explode(F.concat("base", "more")).alias("span"))
    each = each.select("row", "owner", "span", F.xxhash64("span.value").alias("hash"))
    repositories = each.select("row", "owner", "hash").distinct()
    live = (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)
    judged = each.join(value_owners(repositories), "hash").withColumn("live", live)
    kept = judged.filter((F.col("span.kind") != "owned") | F.col("live")).groupBy("row").agg(
        F.collect_list(F.when(F.col("span.kind") == "owned", F.col("span"))).alias("owned"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example"),
    )
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_sort(F.concat("base", F.coalesce("owned", F.slice("more", 1, 0))))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return found.join(kept, "row", "left").select(
        "id", *[count(kind) for kind in PATTERNS], F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(spans).alias("spans"), zero("n_live"), zero("n_example"),
    )
