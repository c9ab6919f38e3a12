"""WARC archives that store each payload once and refer to it from its repeats.

Records are built, shuffled and written as columns, so archives of any size are
made in parallel. All records of one archive open with the same freshly drawn
warcinfo id. No payload can contain that line, so the reader splits files at it
exactly, whatever the payloads hold.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INFO = "WARC-Warcinfo-ID: "


def resolve_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add payload, digest, bytes and original_id to `pages(page_id, url, html)`.

    `original_id` is the smallest page_id with an equal payload of at least
    `least_bytes` bytes, and null for the page that has it and for short payloads.
    A null html is an empty payload. Rows that repeat the original's page_id
    and payload are originals as well; missing page_ids come last.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("bytes"))
    originals = (rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
                 .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    return rows.join(originals, "digest", "left").withColumn(
        "original_id", F.when(~F.col("page_id").eqNullSafe(F.col("original_id")), F.col("original_id")))


def _record_id(run: str, page_id: str) -> F.Column:
    digest = F.md5(F.concat(F.lit(run), F.coalesce(F.col(page_id).cast("string"), F.lit(""))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, records_per_file: int = 50_000) -> None:
    """Write one WARC record per row of `pages(page_id, url, html)` to gzipped files under `path`.

    Repeats of a payload become revisit records without it. Pages without a url
    get no target header.
    """
    run = uuid.uuid4().hex
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("original_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))

    def header(name: str, value: F.Column) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat_ws(
        "", F.lit(f"WARC/1.1\r\n{_INFO}<urn:uuid:{uuid.UUID(run)}>\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", _record_id(run, "page_id")),
        header("WARC-Date", F.lit(now)),
        header("WARC-Target-URI", F.regexp_replace("url", r"\s+", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, header("WARC-Refers-To", _record_id(run, "original_id"))),
        F.when(revisit, header("WARC-Profile", F.lit(PROFILE))),
        header("Page-ID", F.col("page_id").cast("string")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"), http, body, F.lit("\r\n"))
    (resolve_revisits(pages, least_bytes).select(record.alias("value")).write
     .option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives that `write_archives` wrote, with revisits resolved.

    Returns page_id, url, record_type, payload (null for revisits), payload_bytes,
    payload_digest and refers_to, the page_id of the response that a revisit repeats.
    Digests and sizes of responses are computed from the payloads as read.
    """
    info = spark.read.text(path).where(F.col("value").startswith(_INFO)).first()
    if info is None:
        records = spark.createDataFrame([], "value string")
    else:
        opening = f"WARC/1.1\r\n{info[0].strip()}\r\n"
        records = spark.read.option("lineSep", opening).text(path).where("value <> ''")

    def field(name: str) -> F.Column:
        return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))

    blank = "\r\n\r\n"
    parts = (records.withColumn("head", F.substring_index("value", blank, 1))
             .withColumn("http", F.substring_index(F.expr("substring(value, length(head) + 5)"), blank, 1))
             .withColumn("from", F.length("head") + F.length("http") + 9)
             .withColumn("payload", F.expr("substring(value, from, length(value) - from - 3)")))
    parts = parts.select(
        field("Page-ID").cast("long").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"),
        field("WARC-Refers-To").alias("original"), F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("stated"),
        F.when(field("WARC-Type") == "response", F.col("payload")).alias("payload"))
    parts = parts.withColumn("payload_digest", F.coalesce(F.sha2("payload", 256), "stated")).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long"))
    columns = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest"]
    responses = parts.where("record_type = 'response'")
    # Headers meet by payload digest; the payloads themselves stay where they are.
    revisits = parts.where("record_type = 'revisit'").drop("payload_bytes")
    wanted = revisits.select("payload_digest").distinct()
    originals = (responses.select("payload_digest", "record_id", "page_id", "payload_bytes")
                 .join(wanted, "payload_digest", "left_semi").groupBy("payload_digest", "record_id")
                 .agg(F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("payload_bytes"))
                 .withColumnRenamed("record_id", "original"))
    resolved = revisits.join(originals, ["payload_digest", "original"], "left")
    return (responses.select(*columns, F.lit(None).cast("long").alias("refers_to"))
            .union(resolved.select(*columns, "refers_to")))
