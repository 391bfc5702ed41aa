"""Credentials in texts: plain forms by pattern, weak parts by what stands near them.

Passwords and tokens that are assigned, access identifiers and long
hexadecimal runs are always reported.  Account names, bare 40-character keys
and service addresses are common in harmless text; they are reported only
where the complementary parts of a credential stand within ``SCOPE``
characters: a name needs a secret, a key needs an identifier, an address both.
The parts meet in an interval join over cells of that length, against one row
per cell and role, so that a text full of parts never pairs them all.

Only DataFrame functions are used.  Null texts are read as empty ones.  Each
row is judged by itself, also where ids or texts repeat.  Columns other than
the id and the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import shared_dir

SCOPE = 400
#: Kind, role, pattern, and whether it is reported whatever stands near it, in the order of reports.
KINDS = [
    ("assign", "secret", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True),
    ("access", "identifier", r"AKIA[A-Z0-9]{16,}", True),
    ("hex", "secret", r"[0-9a-f]{24,}", True),
    ("account", "identifier", r"""(?i:username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", False),
    ("key", "secret", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", False),
    ("address", "endpoint", r"""https?://[^\x20\x09-\x0D"'<>]+""", False),
]
#: Shortest assigned value that counts.
ASSIGNED = 6
#: Characters in a block of a text that is redacted.
BLOCK = 1024


def _lengths(kind: str, rank: int, pattern: str) -> Column:
    """For every match, its number, the length of the text since the match before, its own length, and whether it counts."""
    gaps, values = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(2 if kind == "assign" else 0))
    found = F.transform(F.arrays_zip(F.col(kind).alias("match"), F.slice(gaps, F.lit(1), F.size(kind)).alias("gap"), values.alias("value")), lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("number"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"),
        (F.length(x["value"]) >= (ASSIGNED if kind == "assign" else 0)).alias("counts")))
    # Without a match, the text is not searched again for what lies between.
    return F.when(F.size(kind) > 0, found).otherwise(F.array().cast("array<struct<rank: int, number: int, gap: int, length: int, counts: boolean>>"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and ``spans`` (start, rank, end, kind, plain, clear) in order; positions count characters.

    ``clear`` is where the text before a span begins, behind all earlier spans.
    ``text_hash`` tells rows with the same id apart by their texts.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", "text", *(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(kind) for kind, _, pattern, _ in KINDS))
    lengths = [_lengths(kind, rank, pattern) for rank, (kind, _, pattern, _) in enumerate(KINDS)]
    rows = rows.select("id", F.xxhash64("text").alias("text_hash"), F.concat(*lengths).alias("found")).checkpoint()
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    # Running sums over the matches of a text give their places, however many there are.
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "rank").orderBy("number")).cast("int")
    about = F.element_at(F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(plain).alias("plain")) for kind, role, _, plain in KINDS)), F.col("rank") + 1)
    parts = rows.select("row", F.inline("found")).withColumn("end", end).where("counts").select(
        "row", (F.col("end") - F.col("length")).alias("start"), "rank", "end", about.alias("about")).select("row", "start", "rank", "end", "about.*").checkpoint()
    cell = F.floor(F.col("start") / SCOPE)
    weak = parts.where("not plain")
    cells = parts.join(weak.select("row").distinct(), "row", "left_semi").groupBy("row", cell.alias("cell"), F.col("role").alias("other")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = weak.withColumn("cell", F.explode(F.array(*(cell + k for k in (-1, 0, 1))))).join(cells, ["row", "cell"]).where(
        (F.col("last") >= F.col("start") - SCOPE) & (F.col("first") <= F.col("start") + SCOPE))
    beside = lambda role: F.max(F.col("other") == role) | (F.first("role") == role)
    span = ["row", "start", "rank", "end", "kind", "plain"]
    linked = near.groupBy(*span).agg((beside("identifier") & beside("secret")).alias("whole")).where("whole").select(*span)
    before = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    kept = parts.where("plain").select(*span).union(linked).withColumn("clear", F.coalesce(F.max("end").over(before), F.lit(0)))
    spans = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*span[1:], "clear"))).alias("spans"))
    return rows.join(spans, "row", "left").select("id", "text_hash", F.coalesce(
        "spans", F.array().cast("array<struct<start: int, rank: int, end: int, kind: string, plain: boolean, clear: int>>")).alias("spans"))


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping ones, replaced by ``mark``; ``spans`` are all that were found in it."""
    # Finding a place in a long string takes a walk from its start, so the text is cut into blocks, once for all spans.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def replaced(row):
        def between(start, end):
            first = F.floor(start / BLOCK).cast("int")
            held = F.array_join(F.slice(row["blocks"], first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.substring(held, start - first * BLOCK + 1, end - start)

        pieces = F.transform(F.filter(row["spans"], lambda s: s["start"] >= s["clear"]), lambda s: F.concat(between(s["clear"], s["start"]), F.lit(mark)))
        return F.concat(F.array_join(pieces, ""), between(row["rest"], row["length"]))

    rest = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    bound = F.struct(blocks.alias("blocks"), spans.alias("spans"), rest.alias("rest"), F.length(text).alias("length"))
    return F.get(F.transform(F.array(bound), replaced), 0)
