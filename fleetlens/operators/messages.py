"""Operators over broker topic records (the Kafka record schema).

Records carry ``key`` (device serial bytes), ``value`` (UTF-8 JSON), ``topic``,
``partition``, ``offset`` and ``timestamp``. A device stays in one partition, so
``(partition, offset)`` identifies a record and orders a device's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import codecs, text

DEFAULT_DEVICE = "default"


def device_of(key: Column | str = "key") -> Column:
    """Device serial of a record: the key as UTF-8, or 'default' for unkeyed records."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(key.cast("string"), F.lit(DEFAULT_DEVICE))


def filter_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    """Records of one topic (all records when ``topic`` is None)."""
    return messages if topic is None else messages.where(F.col("topic") == topic)


def decode_payloads(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Text payloads with device, order and ingest time; transport fields dropped.

    Resent records with equal payloads stay separate rows.
    """
    return filter_topic(messages, topic).select(
        "topic", device_of().alias("device_id"), "partition",
        F.col("offset").alias("seq"), F.col("timestamp").alias("ingested_at"),
        F.col("value").cast("string").alias("payload"))


def resource_fields(payload: Column) -> list[Column]:
    """The stored fields of a resource message: memory as [Total, Used, Free] doubles, the rest as text."""
    parsed = codecs.parse_resource(payload)
    return [parsed["created_at"].alias("created_at"), codecs.memory_array(parsed["memory_info"]).alias("memory_info"),
            parsed["cpu_usage"].alias("cpu_usage"), parsed["battery_level"].alias("battery_level")]


ERROR_FIELDS = ("Date", "Time", "LogType", "ErrorMessage")


def error_fields(raw_log: Column) -> list[Column]:
    """Date, time, type and message of an error message, as stored: empty strings if it has none."""
    return [F.regexp_extract(raw_log, text.ERROR_RECORD_PATTERN, i).alias(name) for i, name in enumerate(ERROR_FIELDS, 1)]


def resource_documents(payloads: DataFrame) -> DataFrame:
    """Resource payloads as stored documents; malformed or NULL payloads keep their row with NULL fields."""
    return payloads.select("device_id", "partition", "seq", "ingested_at", *resource_fields(F.col("payload")))


def error_records(payloads: DataFrame, decode: bool = False) -> DataFrame:
    """Error-log payloads split into Date, Time, LogType and ErrorMessage.

    By default the payload is kept JSON-encoded, as the mart always stored it: ``raw_log``
    keeps its quotes and escapes, and only the compact layout parses. With
    ``decode=True`` the JSON string is decoded first and lines carrying a pid and tid
    parse too. A miss gives four empty strings; a NULL ``raw_log`` gives NULLs.
    """
    own = ["device_id", "partition", "seq", "ingested_at", "raw_log"]
    if not decode:
        return payloads.withColumnRenamed("payload", "raw_log").select(*own, *error_fields(F.col("raw_log")))
    p = text.ERROR_RECORD_WIDE_PATTERN
    fields = [F.regexp_extract("raw_log", p, i) for i in (1, 2, 5, 7)]
    fields[2] = F.concat_ws(" ", fields[2], F.regexp_extract("raw_log", p, 6))
    matched = F.regexp_like("raw_log", F.lit(p))
    return payloads.withColumn("raw_log", codecs.decode_json_string(F.col("payload"))).select(
        *own, *[F.when(matched, field).when(F.col("raw_log").isNotNull(), "").alias(name)
                for field, name in zip(fields, ERROR_FIELDS)])


COLLECTIONS = {schemas.RESOURCE_TOPIC: schemas.RESOURCE_COLLECTION, schemas.ERROR_TOPIC: schemas.ERROR_COLLECTION}


def store_documents(messages: DataFrame) -> DataFrame:
    """Records of both topics as documents of their collections; fields of the other collection are NULL.

    ``_id`` is made of topic, partition and offset, so a record that is delivered again is
    the same document, and a resent one, which has an offset of its own, is another.
    """
    payload = F.col("value").cast("string")

    def of(topic: str, fields: list[Column], names: tuple[str, ...]) -> list[Column]:
        return [F.when(F.col("topic") == topic, field).alias(name) for field, name in zip(fields, names)]

    collection = F.when(F.col("topic") == schemas.RESOURCE_TOPIC, schemas.RESOURCE_COLLECTION).otherwise(
        schemas.ERROR_COLLECTION)
    return messages.where(F.col("topic").isin(*COLLECTIONS)).select(
        F.concat_ws("/", "topic", "partition", "offset").alias("_id"), collection.alias("collection"), "partition",
        F.col("offset").alias("seq"), device_of().alias("device_id"), F.col("timestamp").alias("ingested_at"),
        *of(schemas.RESOURCE_TOPIC, resource_fields(payload), ("created_at", "memory_info", "cpu_usage", "battery_level")),
        *of(schemas.ERROR_TOPIC, [payload, *error_fields(payload)], ("raw_log", *ERROR_FIELDS)))


def parsed_resources(messages: DataFrame) -> DataFrame:
    """Keyed resource records, one per distinct ``(key, value)``, with numeric readings.

    Producer resends repeat key and value; the earliest copy (by timestamp, partition,
    offset) is kept. Readings: memory as doubles, CPU and battery as doubles when their
    text (or JSON number) is a plain decimal number.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    recs = (messages.where((F.col("topic") == schemas.RESOURCE_TOPIC) & F.col("key").isNotNull())
            .groupBy("key", "value").agg(first)
            .select("key", "value", "_first.*"))
    parsed = F.col("parsed")
    return recs.withColumn("parsed", codecs.parse_resource(
        F.col("value").cast("string"), schemas.RESOURCE_MESSAGE_DOUBLE)).select(
        F.col("key").cast("string").alias("device_id"), "partition", "offset", "timestamp",
        parsed["created_at"].alias("created_at"),
        parsed["memory_info"]["Total"].alias("total_gb"),
        parsed["memory_info"]["Used"].alias("used_gb"),
        parsed["memory_info"]["Free"].alias("free_gb"),
        parsed["cpu_usage"].alias("cpu_usage"),
        parsed["battery_level"].alias("battery_level"),
        text.decimal_or_null(parsed["cpu_usage"]).alias("cpu"),
        text.decimal_or_null(parsed["battery_level"]).alias("battery"))


def _variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    kind = _variant_kind(v)
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | \
        kind.startswith("DECIMAL")


def validate_resource(payloads: DataFrame) -> DataFrame:
    """Add ``reason``: why a resource payload is not a well-formed document, or NULL.

    Reasons, first that applies: 'null_value', 'bad_json' (not a JSON object),
    'missing_field' (a field absent; names are case-sensitive), 'bad_memory' (memory_info
    neither null nor an object of numeric Total, Used, Free), 'bad_number' (cpu_usage or
    battery_level not a decimal number given as text or number).

    Each payload is parsed once. A filter on ``reason`` would be moved below the parsing and repeat
    it for every test, so keep the result (``persist``) before filtering.
    """
    doc = F.col("_doc")
    fields = ["created_at", "memory_info", "cpu_usage", "battery_level"]
    present = [F.variant_get(doc, f"$.{f}", "variant").isNotNull() for f in fields]
    mem = F.variant_get(doc, "$.memory_info", "variant")
    mem_ok = F.is_variant_null(mem) | (
        _variant_kind(mem).startswith("OBJECT")
        & _is_number(F.variant_get(mem, "$.Total", "variant"))
        & _is_number(F.variant_get(mem, "$.Used", "variant"))
        & _is_number(F.variant_get(mem, "$.Free", "variant")))

    def number_ok(name: str) -> Column:
        v = F.variant_get(doc, f"$.{name}", "variant")
        as_text = F.when(_variant_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))
        return F.coalesce(_is_number(v) | as_text.rlike(text.DECIMAL_PATTERN), F.lit(False))

    reason = (F.when(F.col("payload").isNull(), "null_value")
              .when(F.coalesce(~_variant_kind(doc).startswith("OBJECT"), F.lit(True)), "bad_json")
              .when(~(present[0] & present[1] & present[2] & present[3]), "missing_field")
              .when(~F.coalesce(mem_ok, F.lit(False)), "bad_memory")
              .when(~(number_ok("cpu_usage") & number_ok("battery_level")), "bad_number"))
    return payloads.withColumn("_doc", codecs.parse_json_value(F.col("payload"))).withColumn("reason", reason).drop("_doc")


RESEND_WINDOW_SECONDS = 10


def resend_group(topic: Column | str = "topic", key: Column | str = "key",
                 value: Column | str = "value") -> Column:
    """One non-null identity of a ``(topic, key, value)`` group: a SHA-256 digest of the
    three fields, NULL fields told apart from empty ones.

    A single non-null column lets the scans partition and join groups with plain
    equality, so the large side is shuffled once; the original fields are kept beside it.
    """
    encoded = F.to_json(F.struct(F.col(topic).alias("t") if isinstance(topic, str) else topic,
                                 F.base64(key).alias("k"), F.base64(value).alias("v")))
    return F.sha2(encoded, 256)


def sent_records(messages: DataFrame) -> DataFrame:
    """Topic records as runs of one, for ``without_resends``."""
    return messages.select(
        resend_group().alias("record"), F.col("timestamp").alias("first_at"),
        F.col("timestamp").alias("last_at"), F.struct("timestamp", "partition", "offset").alias("sent"),
        "topic", "value", F.lit(1).cast("bigint").alias("copies"))


def without_resends(records: DataFrame, window_seconds: float = RESEND_WINDOW_SECONDS) -> DataFrame:
    """The first of every run of copies that follow each other within ``window_seconds``."""
    from fleetlens.operators import ordered

    return ordered.joined_runs(records, "record", int(window_seconds * 1_000_000),
                               {"sent": F.min, "topic": F.first, "value": F.first, "copies": F.sum})


def message_dedup(messages: DataFrame, window_seconds: float = RESEND_WINDOW_SECONDS) -> DataFrame:
    """Records that are not producer resends, with how many resends followed each."""
    return without_resends(sent_records(messages), window_seconds).select(
        "topic", "sent.partition", "sent.offset", "sent.timestamp", F.col("value").cast("string").alias("value"),
        (F.col("copies") - 1).alias("resent"))
