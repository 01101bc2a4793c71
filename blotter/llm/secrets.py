"""Credentials in texts: plain patterns, and multipart credentials linked by position.

Some strings give a credential away on their own (assignments to a password or
token, access-key ids, long hexadecimal runs). Others are weak: a login name, a
bare 40-character key or a service address is usually harmless. A weak
candidate is reported only where complementary parts stand close to it.

Everything runs on Spark's own expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import staged

# Kinds in the order in which spans with the same start are listed.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{32,}",
    "login": r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"""(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""",
}
KINDS = list(PATTERNS)
BASE = KINDS[:3]

# What a weak candidate needs beside it: one of the kinds in every group.
IDENTIFIERS, SECRETS = ["access", "login"], ["assign", "hex", "key"]
COMPLEMENTS = {"login": [SECRETS], "key": [IDENTIFIERS], "endpoint": [IDENTIFIERS, SECRETS]}


def _found(text: Column, kind: str) -> Column:
    """The matches of one kind: text lengths before and of each, and whether it is long enough."""
    pattern = PATTERNS[kind]
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def entry(match: Column, i: Column) -> Column:
        enough = {"assign": F.length(F.regexp_extract(match, pattern, 2)) >= 8,
                  "access": F.length(match) >= 16}.get(kind, F.lit(True))
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"),
                        F.length(F.get(between, i)).alias("gap"), F.length(match).alias("size"),
                        enough.alias("enough"))

    # Most texts hold no match; they are searched once and not split.
    return F.when(text.rlike(pattern), F.transform(matches, entry))


def find_spans(docs: DataFrame, scope: int = 300, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Secret spans of every document, weak ones only with complementary parts.

    ``scope`` is how many characters may lie between a weak candidate and a
    part that completes it. Returns one row per input row: ``doc_id``,
    ``text_key`` (hash of the text) and ``spans``, an array of ``start``,
    ``kind`` (index into ``KINDS``) and ``end`` in code points, in that order.
    NULL or empty text has no spans; rows with equal or NULL ids each give a
    row; an empty table gives none; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = F.flatten(F.array_compact(F.array(*(_found(text, kind) for kind in KINDS))))
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                              F.xxhash64(text).alias("text_key"), found.alias("found")), "secret_candidates")

    order = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(order)
    matches = (rows.select("row", F.inline("found"))
               .select("row", "kind", "enough", (end - F.col("size")).alias("start"), end.alias("end"))
               .where("enough").drop("enough"))
    spans = matches.where(F.col("kind") < len(BASE))
    for kind, groups in COMPLEMENTS.items():
        weak = matches.where(F.col("kind") == KINDS.index(kind))
        for group in groups:
            weak = near(weak, matches.where(F.col("kind").isin([KINDS.index(k) for k in group])), scope)
        spans = spans.unionByName(weak)
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (rows.select("row", "doc_id", "text_key").join(listed, "row", "left")
            .select("doc_id", "text_key", F.coalesce("spans", empty).alias("spans")))


def near(spans: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """Spans with one of ``others`` at most ``scope`` characters away in the same text.

    An interval join on stretches of ``scope`` characters: a span looks into the
    stretches that its surroundings touch. Only the presence of a partner
    matters, so no pairs are made.
    """
    low, high = F.col("start") - scope, F.col("end") + scope
    stretches = F.sequence(F.floor(low / scope), F.floor(high / scope))
    asking = spans.withColumn("stretch", F.explode(stretches)).alias("a")
    # A long partner is present in every stretch that it covers.
    there = others.withColumn("stretch", F.explode(F.sequence(
        F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)))).alias("b")
    on = ((F.col("a.row") == F.col("b.row")) & (F.col("a.stretch") == F.col("b.stretch"))
          & (F.col("b.start") <= F.col("a.end") + scope) & (F.col("b.end") >= F.col("a.start") - scope))
    return asking.join(there, on, "left_semi").drop("stretch").distinct()


def listing(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mask: str = "[secret]", scope: int = 300) -> DataFrame:
    """Replace every reported span of ``text`` by ``mask``; all rows and columns stay.

    Overlapping spans are masked together. Texts without spans, empty and NULL
    ones are returned unchanged.
    """
    found = find_spans(docs, scope).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    # The whole row travels as one value, so its column names can't clash with those of the spans.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("row_key"))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
                       & (F.col("row_key") == F.col("text_key")), "left")
    text = F.col("row.text")

    def add(done: Column, span: Column) -> Column:
        """Append the text since the last span and a mask, unless this span began inside the last one."""
        gap = F.substring(text, (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int"))
        more = F.when(span["start"] < done["end"], F.lit("")).otherwise(F.concat(gap, F.lit(mask)))
        return F.struct(F.concat(done["text"], more).alias("text"),
                        F.greatest(done["end"], span["end"]).alias("end"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    clean = F.aggregate("spans", start, add, lambda done: F.concat(
        done["text"], F.substring(text, (done["end"] + 1).cast("int"), F.length(text))))
    return joined.select(F.col("row").withField("text", F.when(F.col("spans").isNull(), text).otherwise(clean))
                         .alias("row")).select("row.*")
