"""Content-addressed WARC archive.

Payload bytes are stored once under their SHA-256; the exact header block of
every record is stored separately and names that digest. A record whose payload
is already there is a ``revisit``. Records are put together again by a join on
the digest, and each stored payload is hashed anew before it is trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.store import shared_folder, table

LINE = "\r\n"
RECORD_ID = "urn:page:"


def header_block(record_type: Column, refers_to: Column, date: str) -> Column:
    """The WARC/1.1 header lines of a page record, each ended by CR LF. Line ends inside a URL are percent-encoded."""
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def name(page: Column) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), page.cast("string"), F.lit(">"))

    return F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: "), name(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        F.concat(F.lit("WARC-Refers-To: "), name(refers_to)),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("Content-Length: "), F.when(record_type == "revisit", 0).otherwise(F.col("size")).cast("string")),
        F.lit(""),
    )


def header_value(name: str) -> Column:
    """The value of one field of a header block; null if the record lacks it."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def page_number(name: str) -> Column:
    return F.regexp_extract(header_value(name), rf"{RECORD_ID}(-?\d+)", 1).try_cast("long")


def write_archive(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", least_shared: int = 100) -> None:
    """Archive ``pages(page_id, url, html)`` under ``path``: tables ``payloads`` and ``headers``.

    Of equal payloads of at least ``least_shared`` bytes the one with the
    smallest page_id is a response and the others revisit it; shorter ones are
    all responses, though their bytes too are stored once. A null html is an
    empty payload; a null url leaves its field out; pages without a page_id
    come last and are named by an empty number. Rows equal in page_id and
    payload are records of the same kind. An empty table gives an archive
    without records.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    place = F.coalesce("page_id", F.lit(2**63 - 1))
    hashed = pages.select("page_id", "url", body.alias("payload"), place.alias("place")).withColumn("digest", F.sha2("payload", 256))
    first = hashed.groupBy("digest").agg(F.min("place").alias("first"))
    owned = hashed.join(first.withColumnRenamed("first", "place"), ["digest", "place"], "left_semi").dropDuplicates(["digest", "place"])
    owned.select("digest", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")
    records = hashed.select("page_id", "url", "place", "digest", F.octet_length("payload").alias("size")).join(first, "digest")
    again = (F.col("size") >= least_shared) & (F.col("place") != F.col("first"))
    header = header_block(F.when(again, "revisit").otherwise("response"), F.when(again, F.col("first")), date)
    records.select("digest", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/headers")


def stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``(digest, payload)``; reading bytes that no longer match their digest fails."""
    sound = F.sha2("payload", 256) == F.col("digest")
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    return spark.read.parquet(f"{path}/payloads").select("digest", F.when(sound, F.col("payload")).otherwise(wrong).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """What each record's header says, with the size of the payload it names as stored: no payload is moved for this."""
    sizes = stored_payloads(spark, path).select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    return spark.read.parquet(f"{path}/headers").join(sizes, "digest").select(
        page_number("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        F.regexp_extract(header_value("WARC-Payload-Digest"), "sha256:([0-9a-f]{64})", 1).alias("payload_digest"),
        header_value("WARC-Type").alias("record_type"),
        page_number("WARC-Refers-To").alias("refers_to"),
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, header, payload, record)``: each record's own payload, and its bytes as they stand in a WARC file."""
    joined = spark.read.parquet(f"{path}/headers").join(stored_payloads(spark, path), "digest")
    carried = F.when(header_value("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.encode("header", "UTF-8"), F.lit(b"\r\n"), carried, F.lit(b"\r\n\r\n"))
    return joined.select(page_number("WARC-Record-ID").alias("page_id"), "header", "payload", record.alias("record"))


def page_archive(spark, sf_dir: str) -> DataFrame:
    """Archive every page in a new shared folder and list the records read back from it."""
    path = shared_folder(spark, "archive")
    write_archive(table(spark, sf_dir, "pages"), path)
    return read_records(spark, path)
