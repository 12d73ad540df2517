"""Secrets in texts, with the parts of split credentials linked.

Some secrets show by themselves: values assigned to telling names, access
identifiers with a known prefix, long hexadecimal strings.  Others are too weak
to report alone: a bare key of forty characters, an address.  They are reported
only where complementary parts stand close together: a bare key within the scope
of an access identifier, an address within the scope of an identifier and of a
key that belongs to it.  Scopes are intervals around identifiers, and an interval
join finds what lies in them.

Everything runs in SQL functions.  Spark gives matched strings but no positions;
these follow from the lengths of the matches and of the pieces between them.

Defined results: a null text is searched like an empty one and has no spans; spans
are code points, end exclusive; equal texts have equal spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import ensure_checkpoint_dir
from gridflow.sources.tables import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "address")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "key": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "address": r"""https?://[^\x00-\x20"'<>]+""",
}
LEAST_VALUE = 12
# Code points before and after an access identifier that belong to its scope.
SCOPE = 400
BLOCK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once for a lambda that reads it for every element."""
    return F.transform(F.array(value), use)[0]


def _ends(lengths: Column) -> Column:
    """Running totals of an array of lengths, by way of block totals, so that a
    text with very many matches stays cheap."""
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, b: a + b)
    block = lambda i: F.floor(i / BLOCK).cast("int")
    sums = lambda ls: F.transform(F.sequence(F.lit(0), block(F.size(ls) - 1)), lambda b: total(F.slice(ls, b * BLOCK + 1, F.lit(BLOCK))))
    end = lambda ls, bs, i: total(F.slice(bs, F.lit(1), block(i))) + total(F.slice(ls, block(i) * BLOCK + 1, i % BLOCK + 1))
    return _once(lengths, lambda ls: _once(sums(ls), lambda bs: F.transform(ls, lambda _, i: end(ls, bs, i))))


def _spans(found: str, text: str, kind: str) -> Column:
    """The spans of the matches in column ``found``."""
    # one piece more than matches: what follows the last match
    lengths = F.zip_with(F.split(F.col(text), PATTERNS[kind], -1), F.col(found), lambda piece, m: F.length(piece) + F.coalesce(F.length(m), F.lit(0)))
    spans = F.zip_with(_ends(lengths), F.col(found), lambda end, m: F.struct(end.alias("end"), m.alias("match")))
    least = (lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= LEAST_VALUE) if kind == "assign" else (lambda m: F.lit(True))
    spans = F.filter(spans, lambda s: s["match"].isNotNull() & least(s["match"]))
    spans = F.transform(spans, lambda s: F.struct((s["end"] - F.length(s["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def _find(texts: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Add an array of spans for each kind."""
    found = texts.withColumns({f"{k}_found": F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0)) for k in kinds})
    return found.withColumns({k: _spans(f"{k}_found", "text", k) for k in kinds}).drop(*[f"{k}_found" for k in kinds])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, in order."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak parts that complementary ones vouch for.  ``parts`` has a row
    for each span: ``of`` (its text), start, kind, end."""
    kind = lambda k: parts.where(F.col("kind") == KINDS.index(k))
    near = lambda start: F.floor(start / (2 * SCOPE))
    # a scope reaches over two cells at most, or more for a very long identifier
    scopes = kind("access").select("of", F.greatest(F.col("start") - SCOPE, F.lit(0)).alias("opens"), (F.col("end") + SCOPE).alias("closes"))
    scopes = scopes.withColumn("cell", F.explode(F.sequence(near(F.col("opens")), near(F.col("closes")))))
    in_scope = lambda k: kind(k).withColumn("cell", near(F.col("start"))).join(scopes, ["of", "cell"]).where("start >= opens AND end <= closes")
    keys = in_scope("key")
    vouched = keys.select("of", "opens", "closes").distinct()
    addresses = in_scope("address").join(vouched, ["of", "opens", "closes"])
    return keys.select("of", "start", "kind", "end").union(addresses.select("of", "start", "kind", "end")).distinct()


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: key, ``strong`` and ``linked``, both arrays of
    (start, kind, end) with kinds numbered as in ``KINDS``."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    of = F.when(F.contains("text", F.lit("AKIA")), F.xxhash64("text"))
    strong = _find(texts.withColumn("of", of), KINDS[:3]).select("key", "of", F.concat(*KINDS[:3]).alias("strong"))

    # weak parts are looked for only in texts that may hold an access identifier
    parts = (
        _find(texts.select(of.alias("of"), "text").where("of IS NOT NULL"), ("access", "key", "address"))
        .select("of", F.explode(F.concat("access", "key", "address")).alias("part")).select("of", "part.*").distinct().checkpoint()
    )
    linked = linked_parts(parts).groupBy("of").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    # texts without parts spread over the join by their own keys
    return (
        strong.withColumn("of", F.coalesce("of", F.xxhash64("key", F.lit("no parts"))))
        .join(linked, "of", "left").select(F.col("key").alias(key), "strong", F.coalesce("linked", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("linked"))
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("strong", lambda s: s["kind"] == KINDS.index(k))).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("strong", "linked")).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )
