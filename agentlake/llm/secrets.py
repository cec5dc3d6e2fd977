"""Secret scan: credential spans, and weak candidates that complementary parts confirm.

Strong spans stand alone: keyword assignments (``token = "..."``), access
identifiers (``AKIA...``) and long hexadecimal runs. Weak candidates are common
in harmless text, so each is reported only when the parts that would make it
usable lie within ``scope`` characters of it:

* ``opaque`` (a 32+ character mixed-case key without a keyword) needs an access
  identifier or an endpoint;
* ``endpoint`` (a URL or connection string) needs an access identifier or a
  secret (assignment, hexadecimal run);
* ``login`` (``user = name``) needs a secret and an endpoint.

Everything is a column expression, so a scan is one pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGN = rf"""(?i:{KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order that breaks ties between spans with the same start.
STRONG = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
WEAK = {
    "opaque": "[A-Za-z0-9+/]{32,}={0,2}",
    "endpoint": r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""",
    "login": r"""(?i:\b(?:user|username|login|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{2,}""",
}
#: Plain text of which a match holds at least one; texts without it skip the pattern.
HOLDS = {"assign": ["=", ":"], "access": ["AKIA"], "endpoint": ["://"], "login": ["=", ":"]}
MIXED = ["[A-Z]", "[a-z]", "[0-9]"]
#: Weak kind: groups of kinds; each group must have a span in scope.
PARTS = {
    "opaque": [["access", "endpoint"]],
    "endpoint": [["access", "assign", "hex"]],
    "login": [["assign", "hex"], ["endpoint"]],
}
SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"
MIN_VALUE = 6


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as spans in characters, end exclusive.

    The text between matches comes from ``split``; running lengths of gaps and
    matches give the positions.
    """
    rank = [*STRONG, *WEAK].index(kind)
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    gaps = F.split(text, pattern, -1)
    span = lambda start, hit: F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                       (start + F.length(hit)).alias("end"))
    placed = F.aggregate(
        F.arrays_zip(found.alias("hit"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
            F.concat(acc["spans"], F.array(span(acc["at"] + F.length(x["gap"]), x["hit"]))).alias("spans")),
        lambda acc: acc["spans"])
    hints = [text.contains(part) for part in HOLDS.get(kind, [])]
    possible = reduce(lambda a, b: a | b, hints) & text.rlike(pattern) if hints else text.rlike(pattern)
    return F.when(possible, placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def _near(span: Column, others: Column, scope: int) -> Column:
    return F.exists(others, lambda o: (o["start"] <= span["end"] + scope) & (o["end"] >= span["start"] - scope))


def find_secrets(docs: DataFrame, text: str = "text", scope: int = 200, into: str = "spans") -> DataFrame:
    """Add ``into``: array of (start, rank, kind, end) by start, then kind; null or empty text has no spans.

    Other columns pass through unchanged, repeated rows included.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = {kind: f"__{kind}" for kind in [*STRONG, *WEAK]}
    out = docs.withColumns({found[kind]: matches(body, kind, pattern) for kind, pattern in (STRONG | WEAK).items()})
    cut = lambda s: F.substring(body, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    out = out.withColumns({
        found["assign"]: F.filter(found["assign"], lambda s: F.length(F.regexp_extract(cut(s), ASSIGN, 1)) >= MIN_VALUE),
        found["opaque"]: F.filter(found["opaque"], lambda s: reduce(lambda ok, part: ok & cut(s).rlike(part), MIXED, F.lit(True)))})
    strong = [F.col(found[kind]) for kind in STRONG]
    inside = lambda w: F.exists(F.concat(*strong), lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))

    def linked(weak: str) -> Column:
        groups = [F.concat(*[F.col(found[kind]) for kind in kinds]) for kinds in PARTS[weak]]
        return F.filter(found[weak], lambda w: reduce(lambda ok, group: ok & _near(w, group, scope), groups, ~inside(w)))

    return out.withColumn(into, F.array_sort(F.concat(*strong, *map(linked, WEAK)))).drop(*found.values())


def redact(docs: DataFrame, text: str = "text", scope: int = 200) -> DataFrame:
    """Replace every found span by ``[kind removed]``; rows and columns stay as they are."""
    spans = find_secrets(docs, text, scope, into="__spans")
    piece = lambda start, end: F.substring(F.col(text), (start + 1).cast("int"), (end - start).cast("int"))
    masked = F.aggregate(
        "__spans", F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out")))
        .otherwise(F.struct(s["end"].alias("at"), F.concat(acc["out"], piece(acc["at"], s["start"]), F.lit("["), s["kind"], F.lit(" removed]")).alias("out"))),
        lambda acc: F.concat(acc["out"], piece(acc["at"], F.length(F.col(text)).cast("bigint"))))
    return spans.withColumn(text, F.when(F.size("__spans") > 0, masked).otherwise(F.col(text))).drop("__spans")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of strong spans, a digest of them, and all spans as ``kind:start:end`` text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    strong = F.filter("spans", lambda s: s["rank"] < len(STRONG))
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in STRONG],
        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
