"""Not-modified web captures resolved to the full response they refer to.

A crawler that asks again for a page it knows may be told "not modified"; its
archive then holds a revisit without content.  Each revisit is joined, as of
its time, to the latest earlier full response of the same canonical URL.  The
validators must agree: the entity tag where both have one, else the date of
last modification.  Headers that such an answer may renew replace the stored
ones.

One URL may hold most captures.  They are dealt by URL and time, the join runs
within each part, and only each part's last response is carried into later
parts of its URL.

Times are compared strictly; of several responses at one time the greatest id
counts.  Captures without URL or time, and revisits without a match, come back
with a status that says so.  Repeated rows are resolved each.  Columns other
than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import shared_dir

#: Headers that a not-modified answer carries to renew those of the stored response.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without user, default port and fragment, and with a path."""
    part = lambda k: F.regexp_extract(url, r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#:]*)(?::(\d*))?([^?#\s]*)(\?[^#\s]*)?", k)
    scheme, port = F.lower(part(1)), part(3)
    default = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    path = F.when(part(4) == "", "/").otherwise(part(4))
    return F.when(scheme == "", F.trim(url)).otherwise(
        F.concat(scheme, F.lit("://"), F.lower(part(2)), F.when(default, "").otherwise(F.concat(F.lit(":"), port)), path, part(5)))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged(stored: Column, renewing: Column) -> Column:
    """Stored headers, with those replaced that the newer answer renews."""
    new = F.filter(renewing, lambda h: F.lower(h["name"]).isin(RENEWED))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve every revisit of captures (record_id, url, captured_at, revisit, headers).

    ``headers`` is an array of (name, value).  Returns record_id, url,
    captured_at, status, refers_to (the response's record_id) and headers.
    """
    shared_dir(captures.sparkSession)
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("url"), F.unix_micros("captured_at").alias("at"), "captured_at", "revisit",
                           F.coalesce("headers", F.slice(F.array(F.struct(F.lit("").alias("name"), F.lit("").alias("value"))), 1, 0)).alias("headers"))
    usable = F.col("url").isNotNull() & F.col("at").isNotNull()
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal times of a URL stay in one part, so a response never counts as earlier than its own time.
    dealt = rows.where(usable).repartitionByRange(parts, "url", "at").withColumn("part", F.spark_partition_id()).checkpoint()
    response = F.when(~F.coalesce("revisit", F.lit(False)), F.struct("at", "record_id", "headers"))
    earlier = Window.partitionBy("part", "url").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last = dealt.groupBy("part", "url").agg(F.max(response).alias("carried")).withColumn(
        "carried", F.max("carried").over(Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    found = dealt.withColumn("response", F.max(response).over(earlier)).where("revisit").join(last, ["part", "url"]).withColumn(
        "response", F.coalesce("response", "carried"))
    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    stored, asked = F.col("response.headers"), F.col("headers")
    agree = F.coalesce(tag(stored) == tag(asked), header(stored, "last-modified") == header(asked, "last-modified"), F.lit(False))
    found = found.withColumn("status", F.when(F.col("response").isNull(), "no earlier response").when(agree, "resolved").otherwise("validators differ"))
    resolved = F.col("status") == "resolved"
    out = found.select("record_id", "url", "captured_at", "status", F.when(resolved, F.col("response.record_id")).alias("refers_to"),
                       F.when(resolved, merged(stored, asked)).otherwise(asked).alias("headers"))
    lost = rows.where(~usable).where("revisit").select("record_id", "url", "captured_at", F.lit("no URL or time").alias("status"), F.lit(None).alias("refers_to"), "headers")
    return out.unionByName(lost)
