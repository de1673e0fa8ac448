"""Keyed messages of the raw topic: encoding, decoding and publishing.

A message's key is the posting's job_id and its value the posting as UTF-8 JSON plus two
transport fields. Decoding parses each value once into a VARIANT, which tells apart an
absent member, an explicit null, and non-string list items without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import after_last_slash

RAW_TOPIC = "postings.raw"
RAW_STRING_FIELDS = ["job_id", "title", "company", "location", "job_type", "experience",
                     "posted_date", "url", "scraped_at", "keyword"]
MESSAGE_FIELDS = ["job_id", "title", "company", "location", "job_type", "experience", "skills",
                  "posted_date", "url", "scraped_at", "keyword"]

# Producer settings: acknowledgement from all replicas, three retries, gzip batches.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.compression.type": "gzip"}


def message_key(job_id: Column | str) -> Column:
    """UTF-8 bytes of the job_id; NULL for a NULL or blank id."""
    c = F.col(job_id) if isinstance(job_id, str) else job_id
    return F.when(c.isNotNull() & (c != ""), c.cast("binary"))


def message_value(source_file: Column | str) -> Column:
    """The posting as a UTF-8 JSON object: the 11 raw fields (nulls written, never omitted),
    ``_source_file`` (name after the last '/') and ``_pipeline_stage`` 'raw'."""
    body = F.struct(*[F.col(c) for c in MESSAGE_FIELDS],
                    after_last_slash(source_file).alias("_source_file"),
                    F.lit("raw").alias("_pipeline_stage"))
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def encode_messages(raw: DataFrame) -> DataFrame:
    return raw.select("seq", message_key("job_id").alias("key"), message_value("source_file").alias("value"))


def publish(messages: DataFrame, topic: str, bootstrap_servers: str | None = None,
            path: str | None = None) -> None:
    """Write keyed messages to a topic.

    With ``bootstrap_servers`` the Kafka sink is used with acknowledged, retried, compressed
    writes; a send that still fails fails the job. With ``path`` the messages are appended as
    Parquet files in the shape of Spark's Kafka source (for runs without a broker).
    """
    out = messages.withColumn("topic", F.lit(topic))
    if bootstrap_servers:
        (out.select("key", "value", "topic").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).options(**PRODUCER_OPTIONS).save())
    elif path:
        out.write.mode("append").parquet(path)
    else:
        raise ValueError("publish needs bootstrap_servers or path")


# -- decoding -----------------------------------------------------------------------------
def decode_reason(value: Column | str, parsed: Column | None = None) -> Column:
    """Why a message value cannot be decoded, or NULL when it decodes to a JSON object.

    ``parsed`` is the value's already parsed document, when the caller has it, so each value
    is parsed once. A document that parsed is an object exactly when its text starts, after
    JSON white space, with '{'.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    doc = parsed if parsed is not None else F.try_parse_json(text)
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
            .when(doc.isNull(), F.lit("invalid_json"))
            .when(~F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{")), F.lit("not_object")))


def string_member(doc: Column, name: str) -> Column:
    """A JSON member as text; absent or null gives NULL."""
    return F.try_variant_get(doc, f"$.{name}", "string")


def string_items(doc: Column, path: str) -> Column:
    """The string items of a JSON list, in order; a value that is not a list gives NULL."""
    items = F.try_variant_get(doc, path, "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(strings, lambda x: F.variant_get(x, "$", "string"))


def raw_posting_columns(doc: Column) -> list[Column]:
    """The 11 raw posting fields of a parsed JSON posting."""
    cols = {c: string_member(doc, c) for c in RAW_STRING_FIELDS}
    cols["skills"] = string_items(doc, "$.skills")
    return [cols[c].alias(c) for c in MESSAGE_FIELDS]


# Message encoding stated in SQL (DuckDB dialect), over ``raw_postings``.
ENCODE_MESSAGES_SQL = """
SELECT seq, CASE WHEN coalesce(job_id, '') <> '' THEN encode(job_id) END AS key,
       encode(to_json({'job_id': job_id, 'title': title, 'company': company, 'location': location,
                       'job_type': job_type, 'experience': experience, 'skills': skills, 'posted_date': posted_date,
                       'url': url, 'scraped_at': scraped_at, 'keyword': keyword,
                       '_source_file': regexp_extract(source_file, '([^/]*)$', 1), '_pipeline_stage': 'raw'})::VARCHAR)
           AS value
FROM raw_postings
"""
