"""A content-addressed archive of web records.

Each record's payload is stored once under its SHA-256 digest, however many records
share it; the exact header bytes of every record are kept apart, and reading joins the
two back into the original WARC records. The archive is a folder of two Parquet
tables:

``payloads``  digest, payload
``records``   page_id, digest, header

A record whose payload was already written by an earlier page is a ``revisit``: its
WARC form has no body and names the page that has it. Payloads below
``least_revisit`` bytes are never worth a revisit record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT = 100
#: Capture time written to the headers unless the caller has one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(page_id.cast("string")), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """Header bytes of a record up to its payload: the WARC fields, then the HTTP head."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    body = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # A line break inside a URL would end its header field.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(
            revisit,
            F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), _record_id(F.col("refers_to"))),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + body).cast("string"), F.lit("\r\n\r\n"), http,
    )


def write_archive(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT, date: str = UNKNOWN_DATE) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to a new archive.

    The payload is the html in UTF-8; a null html is an empty payload. Of records with
    equal payloads the one with the least page_id has the body. Rows that repeat a
    page_id are written as often as they come. Other columns are ignored.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    given = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    given.select("digest", "payload").dropDuplicates(["digest"]).write.mode("error").option(
        "compression", "zstd"
    ).parquet(f"{folder}/payloads")
    listed = given.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    first = listed.groupBy("digest").agg(F.min("page_id").alias("first_page"))
    # A null page_id next to a known one is a revisit of it.
    again = (F.col("payload_bytes") >= least_revisit) & F.col("first_page").isNotNull()
    again &= ~F.col("page_id").eqNullSafe(F.col("first_page"))
    records = listed.join(first, "digest").select(
        "page_id", "url", "digest", "payload_bytes",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first_page")).alias("refers_to"),
    )
    records.withColumn("header", _header(date)).select("page_id", "digest", "header").write.mode("error").option(
        "compression", "zstd"
    ).parquet(f"{folder}/records")


def _field(header: Column, name: str) -> Column:
    """Value of a header field; empty if there is none."""
    return F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)(?:\r|$)", 1)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, each with its full payload.

    Returns page_id, record_type, refers_to, payload, payload_bytes, payload_digest and
    warc, the original record's bytes. Size and digest are taken from the stored bytes, type
    and reference from the header of the rebuilt record. Reading fails where bytes do not
    match the address they are stored under, or a header does not fit its record.
    """
    digest = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "digest",
        F.when(digest == F.col("digest"), digest).otherwise(damaged).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    records = spark.read.parquet(f"{folder}/records")
    head = F.substring_index("header", "\r\n\r\n", 1)
    told = records.select(
        "page_id", "digest", "header", F.octet_length(head).alias("head_bytes"),
        *[_field(head, f).alias(n) for f, n in (
            ("WARC-Type", "type"), ("WARC-Refers-To", "origin"), ("WARC-Payload-Digest", "named"), ("Content-Length", "length"),
        )],
    )
    revisit = F.col("type") == "revisit"
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    rebuilt = told.join(stored, "digest").withColumn("warc", F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")))
    # A blank line follows the header, and another the record.
    fits = F.octet_length("warc") - F.col("head_bytes") - 8 == F.col("length").try_cast("long")
    fits &= F.col("type").isin("response", "revisit") & (revisit == (F.col("origin") != ""))
    fits &= F.col("named") == F.concat(F.lit("sha256:"), F.col("digest"))
    unfit = F.raise_error(F.concat(F.lit("damaged header of page "), F.coalesce(F.col("page_id").cast("string"), F.lit("null"))))
    origin = F.url_decode(F.regexp_extract("origin", "^<urn:page:(.*)>$", 1)).try_cast(records.schema["page_id"].dataType)
    return rebuilt.select(
        "page_id", F.when(fits, F.col("type")).otherwise(unfit).alias("record_type"), F.when(revisit, origin).alias("refers_to"),
        "payload", "payload_bytes", "payload_digest", "warc",
    )
