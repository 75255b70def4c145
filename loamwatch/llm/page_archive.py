"""Read and write crawled pages as WARC archives, deduplicating large payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.llm.frames import broadcast_if_small
from loamwatch.llm.warc import read_warc, write_warc
from loamwatch.workspace import materialize

_PAGE_ID_HEADER = "WARC-Page-ID"


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 1000) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    When pages share a payload of at least ``min_revisit_bytes``, the one with the largest id is
    written as a response record and the rest as revisit records that refer to it. A null ``html``
    becomes an empty payload, a null url is omitted from the record, and null ids sort first.
    Duplicate rows produce duplicate records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        # Deduplicate on SHA-256: the SHA-1 digest that archives declare is open to collision attacks.
        "content",
        F.unhex(F.sha2("payload", 256)),
    )
    record_ref = F.struct("page_id", _record_id().alias("record_id"))
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(record_ref).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1),
        "originals",
    )
    refers_to = F.nullif(F.col("original.record_id"), F.col("record_id"))
    records = (
        hashed_pages.join(broadcast_if_small(originals), "content", "left")
        .withColumn("record_id", _record_id())
        .select(
            F.when(refers_to.isNull(), "response")
            .otherwise("revisit")
            .alias("record_type"),
            "record_id",
            F.col("url").alias("target_uri"),
            refers_to.alias("refers_to"),
            F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
            F.create_map(F.lit(_PAGE_ID_HEADER), F.col("page_id").cast("string")).alias(
                "headers"
            ),
            F.lit("text/html; charset=utf-8").alias("http_content_type"),
            F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        )
    )
    write_warc(records, path)


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read ``page_id``, ``url``, ``record_type`` and ``refers_to`` for each archived page.

    For a revisit, ``refers_to`` is the id of the original page. ``payload_exprs`` adds columns
    derived from ``payload``. They are computed once per response and joined to its revisits, whose
    own content blocks are never read.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        read_columns = ["record_type", "target_uri", "headers", *columns]
        page_id = F.try_element_at("headers", F.lit(_PAGE_ID_HEADER.lower())).try_cast(
            "long"
        )
        return read_warc(
            spark, path, read_columns, where=F.col("record_type") == record_type
        ).select(
            page_id.alias("page_id"),
            F.col("target_uri").alias("url"),
            "record_type",
            *columns
        )

    base_columns = ["page_id", "url", "record_type"]
    responses = materialize(
        read_records("response", "record_id", "payload")
        .withColumns(payload_exprs)
        .select(*base_columns, "record_id", *payload_exprs),
        "responses",
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    revisits = materialize(
        read_records("revisit", "refers_to").withColumnRenamed(
            "refers_to", "record_id"
        ),
        "revisits",
    )
    referenced = originals.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    resolved = revisits.join(
        materialize(referenced.distinct(), "originals"), "record_id", "left"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select(*base_columns, "refers_to", *payload_exprs)


def _record_id() -> Column:
    """Build a deterministic, name-based UUID for the page so task retries write the same record."""
    digest = F.md5(F.concat(F.to_json(F.struct("page_id", "url")), F.hex("content")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
