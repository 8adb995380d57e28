"""Web archives (WARC 1.0): writing pages and reading records back by verified boundaries.

Archives are read in splits, cut at every occurrence of the version line, so records
spread over tasks whatever the file size.  The version line can also stand inside a
payload.  Each cut is therefore only a candidate: its headers give the offset where
the next record must start.  Runs of candidates that follow each other directly are
contracted within their split, and pointer jumping from offset 0 of each file finds
the runs that are reachable; all other candidates are parts of a payload.

Defined results: a null payload is empty; repeated pages are archived as they come;
an empty table gives an archive without records; text after a broken header is
unreachable and not returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import small_or_shuffled, stored

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
#: Payloads from this size on are stored once; later copies only refer to it.
MIN_REVISIT_BYTES = 1000
RECORD_ID = "urn:page:"


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, payload ``digest`` and ``refers_to`` of pages whose payload equals that
    of a page with a larger id, which is the one that is stored; one row for repeated pages."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    large = stored(
        pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
        .where(F.col("n") >= min_bytes).drop("n"), "payload-digests")
    stored_as = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    return large.join(stored_as.where("copies > 1"), "digest").where("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``page_id``, ``url``, ``html`` to a new folder, one
    archive file per task."""
    refers = small_or_shuffled(stored(revisits(pages, min_revisit_bytes), "page-revisits"))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary"))).join(refers, ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    rid = lambda page: F.concat(F.lit(f"<{RECORD_ID}"), page.cast("string"), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), rid(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Refers-To: "), rid(F.col("refers_to"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1(F.col("html").cast("binary"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    rows.select(F.concat(F.lit(MAGIC), head, F.lit(BREAK), block).alias("value")).write.option("lineSep", BREAK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archive cut after every version line, with each piece's place in reading order."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"))


def _header(name: str):
    return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _payload(value, skipped, size):
    return F.substring(value.cast("binary"), skipped + 1, size)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """One row per piece: its byte offset, headers, and ``next``, the offset its
    headers give to the following record.  Payload digests are of pieces that hold
    their whole record."""
    value = F.col("value")
    parsed = _pieces(spark, path).withColumn("head", F.substring_index("value", BREAK, 1)).select(
        "*", F.octet_length("value").alias("piece_bytes"), F.octet_length("head").alias("head_bytes"),
        _header("Content-Length").try_cast("long").alias("length"), _header("WARC-Type").alias("record_type"),
        _header("WARC-Record-ID").alias("record_id"), _header("WARC-Refers-To").alias("refers_to"),
        _header("WARC-Target-URI").alias("target_uri"), _header("Content-Type").startswith("application/http").alias("http"))
    skipped = F.when(F.col("http") & (F.col("length") > 0), F.octet_length(F.substring_index(value, BREAK, 2))).otherwise(
        F.col("head_bytes")) + len(BREAK)
    size = F.col("head_bytes") + len(BREAK) + F.col("length") - skipped
    whole = F.col("piece_bytes") >= F.col("head_bytes") + len(BREAK) + F.col("length")
    parsed = parsed.withColumns({"skipped": skipped.cast("int"), "payload_bytes": size.cast("long"), "whole": whole})
    small = stored(
        parsed.withColumn("payload_digest", F.when(F.col("whole"), F.sha1(
            _payload(value, F.col("skipped"), F.col("payload_bytes").cast("int"))))).drop("value", "head", "http"),
        "archive-candidates")
    # Pieces tile their file, so offsets are running sums: first over splits, then inside each.
    width = F.col("piece_bytes") + len(MAGIC)
    splits = small.groupBy("file", "block").agg(F.sum(width).alias("bytes"))
    before = F.coalesce(F.sum("bytes").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = small_or_shuffled(stored(splits.select("file", "block", before.alias("base")), "archive-splits"))
    inside = Window.partitionBy("file", "block").orderBy("piece")
    end = F.col("base") + F.sum(width).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    start = end - width - len(MAGIC)
    return small.join(bases, ["file", "block"]).withColumn("start", start).withColumn(
        "next", F.col("start") + len(MAGIC) + F.col("head_bytes") + 2 * len(BREAK) + F.col("length")).drop("base")


def reachable(found: DataFrame) -> DataFrame:
    """The candidates that a chain of record lengths reaches from the start of their file."""
    inside = Window.partitionBy("file", "block").orderBy("start")
    breaks = ~F.col("next").eqNullSafe(F.lead("start").over(inside))
    runs = found.withColumn("_break", breaks).withColumn(
        "_run", F.coalesce(F.sum(F.col("_break").cast("long")).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_exit", F.last("next").over(
        Window.partitionBy("file", "block", "_run").orderBy("start").rowsBetween(0, Window.unboundedFollowing)))
    runs = stored(runs, "archive-runs")
    jumps = runs.where("_exit is not null and _exit > start").select("file", "start", "_exit")
    entered = runs.where("start = 0").select("file", "start").distinct()
    reached, before = stored(entered, "archive-entries"), -1
    while (now := reached.count()) > before:
        before = now
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("_exit").alias("start"))
        reached = stored(reached.union(further).distinct(), "archive-entries")
        twice = jumps.alias("a").join(
            jumps.alias("b"), (F.col("a.file") == F.col("b.file")) & (F.col("a._exit") == F.col("b.start")), "left")
        jumps = stored(twice.select("a.file", "a.start", F.coalesce("b._exit", "a._exit").alias("_exit")), "archive-jumps")
    entries = runs.join(reached, ["file", "start"]).groupBy("file", "block", "_run").agg(F.min("start").alias("_entry"))
    return runs.join(entries, ["file", "block", "_run"]).where("start >= _entry").drop("_run", "_entry", "_exit", "_break")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: ids, type, target, reference, and the size and SHA-1 of
    the full payload; a revisit has those of the record it refers to."""
    found = stored(candidates(spark, path), "archive-offsets")
    records = stored(reachable(found), "archive-records")
    split = records.where(~F.col("whole"))
    joined = payloads(spark, path, found, split).select("file", "start", F.sha1("payload").alias("_joined"))
    own = records.join(joined, ["file", "start"], "left").withColumn(
        "payload_digest", F.coalesce("_joined", "payload_digest")).drop("_joined")
    kept = own.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest")
    ).dropDuplicates(["refers_to"])
    return own.join(kept, "refers_to", "left").select(
        "record_id", "record_type", "target_uri", "refers_to",
        F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("_digest", "payload_digest").alias("payload_digest"))


def payloads(spark: SparkSession, path: str, found: DataFrame, records: DataFrame) -> DataFrame:
    """``file``, ``start`` and ``payload`` (bytes) of ``records``, a subset of
    ``reachable(found)``.  Pieces cut at a version line inside the payload are put
    together again."""
    owner = records.select(F.col("file").alias("_file"), F.col("start").alias("_start"), "next",
                           F.col("skipped").alias("_skip"), F.col("payload_bytes").alias("_size"))
    parts = found.select("file", "start", "piece").join(
        owner, (F.col("file") == F.col("_file")) & (F.col("start") >= F.col("_start")) & (F.col("start") < F.col("next")))
    parts = small_or_shuffled(stored(parts.drop("file", "next"), "payload-pieces"))
    whole = _pieces(spark, path).select("piece", "value").join(parts, "piece").groupBy("_file", "_start", "_skip", "_size").agg(
        F.sort_array(F.collect_list(F.struct("start", "value"))).alias("p"))
    text = F.array_join(F.transform("p", lambda x: x["value"]), MAGIC)
    return whole.select(F.col("_file").alias("file"), F.col("_start").alias("start"),
                        _payload(text, F.col("_skip"), F.col("_size").cast("int")).alias("payload"))
