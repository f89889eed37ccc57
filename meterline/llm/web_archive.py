"""A content-addressed archive of web pages in WARC form.

Two Parquet tables make up an archive. ``payloads`` holds each distinct payload once
under its SHA-256. ``records`` holds the exact headers of each page's WARC record and
the address of its payload. Of the pages with equal payloads the one with the smallest
id is a response and the others revisit it. Reading joins the two tables, checks every
payload against its address and takes all else from the headers. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.joins import with_facts

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX_DIGITS, _BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32: five hexadecimal digits make four digits, eight times."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _HEX_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _headers(date: str) -> Column:
    """WARC and HTTP headers of one page's record, from the columns of ``write_archive``."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    url = lambda name: F.regexp_replace(F.coalesce(name, F.lit("")), r"[\x00-\x20]", "%20")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("_bytes").cast("string"), F.lit(CRLF + CRLF))
    body = F.length(http) + F.when(F.col("_revisit"), 0).otherwise(F.col("_bytes"))
    revisit = F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", _record_id(F.col("_owner"))),
                       line("WARC-Refers-To-Target-URI", url(F.col("_owner_url"))))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(F.col("_revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        line("WARC-Target-URI", url(F.col("url"))), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_sha1"))),
        F.when(F.col("_revisit"), revisit).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", body.cast("string")), F.lit(CRLF), http)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                  id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Archive every row of ``pages`` under ``path``, which must not exist yet.

    A null page is empty. Payloads under ``min_revisit_bytes`` are never revisited. Rows
    that repeat both id and payload are responses alike. Each task first reduces its own
    copies of a payload, so a page that fills a third of the table moves as one row a task, and
    the records of such a page are spread over many tasks.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    plain = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    plain = plain.withColumn("address", F.sha2("payload", 256))
    owner = F.min(F.struct("page_id", "url"))
    plain.groupBy("address").agg(F.first("payload").alias("payload"), owner.alias("owner"), F.count("*").alias("pages")).write.parquet(
        f"{path}/payloads")
    owners = spark.read.parquet(f"{path}/payloads").select(
        F.col("address").alias("_address"), F.col("owner.page_id").alias("_owner"),
        F.col("owner.url").alias("_owner_url"), F.octet_length("payload").alias("_bytes"),
        base32_sha1(F.col("payload")).alias("_sha1"), F.col("pages").alias("_pages"))
    joined = with_facts(plain.drop("payload"), "address", owners, "_address", count_col="_pages")
    revisit = (F.col("_bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("_owner"))
    joined.withColumn("_revisit", F.coalesce(revisit, F.lit(False))).select(
        "page_id", "address", _headers(date).alias("headers")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id``, ``record_type``, ``refers_to`` (the id of the page
    that a revisit repeats), ``payload_bytes``, ``payload_digest``, ``payload`` and
    ``record``, the complete bytes of the WARC record.

    A payload that is missing or doesn't match its address raises an error."""
    found = F.sha2("payload", 256) == F.col("address")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.col("address").alias("_address"), F.col("pages").alias("_pages"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(found, base32_sha1(F.col("payload"))).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))).alias("payload_digest"))
    header = lambda pattern: F.regexp_extract("headers", pattern, 1)
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    records = with_facts(spark.read.parquet(f"{path}/records"), "address", payloads, "_address", count_col="_pages")
    lost = F.raise_error(F.concat(F.lit("missing payload "), F.col("address")))
    return (records.withColumn("payload", F.coalesce("payload", lost))
            .withColumn("record_type", header(r"\r\nWARC-Type: (\w+)\r\n"))
            .withColumn("refers_to", F.expr("try_cast(regexp_extract(headers, r'\\r\\nWARC-Refers-To: <urn:page:(-?\\d+)>', 1) as bigint)"))
            .withColumn("record", F.concat(F.col("headers").cast("binary"), body, F.lit((CRLF + CRLF).encode())))
            .select("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "record"))
