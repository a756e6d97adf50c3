"""JSON encoding and decoding of payloads, messages and stored documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import schemas

# Timestamps inside JSON documents: ISO-8601 with milliseconds and a zone ('Z' for UTC).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def encode_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal (quotes and escapes added)."""
    return F.to_json(text.cast("variant"))


def parse_json_value(payload: Column) -> Column:
    """The payload as one JSON value (variant); NULL if it is malformed or more text follows.

    The parser stops after a complete value. So the payload is read as the only element of an
    array and as a field of an object: text that ends the one early breaks the other.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(named, "$.v", "variant"))


def decode_json_string(payload: Column) -> Column:
    """Decode a JSON string literal back to its text; NULL unless the payload is one."""
    parsed = parse_json_value(payload)
    return F.when(F.schema_of_variant(parsed) == "STRING",
                  F.try_variant_get(parsed, "$", "string"))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object(payload: Column) -> Column:
    """Whether the payload is exactly one JSON object; false for NULL.

    Text without a ']' can't end an array early, so it is only read as the element of one (see
    ``parse_json_value``).
    """
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    ended = ~payload.contains("]") | parse_json_value(payload).isNotNull()
    return F.coalesce(payload.rlike(r"^\s*\{") & alone & ended, F.lit(False))


def parse_object(payload: Column, schema: str, read: Column | None = None, whole: Column | None = None) -> Column:
    """A payload that is exactly one JSON object, read against ``schema``.

    Field names are case-sensitive. Anything else, also an object that more text follows, gives
    a struct of NULLs, never an error. ``read`` is what to read instead of a valid payload;
    ``whole`` is the result of ``is_object``, if a column has it already.
    """
    read = payload if read is None else read
    whole = is_object(payload) if whole is None else whole
    return F.from_json(F.when(payload.isNull() | whole, read).otherwise(F.lit("{")), schema, STRICT_JSON)


#: A number where a resource message should have text.
BARE_NUMBER = r'("(?:created_at|cpu_usage|battery_level)"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def parse_resource(payload: Column, schema: str = schemas.RESOURCE_MESSAGE) -> Column:
    """A resource message read against its schema (see ``parse_object``).

    A JSON number in a text field keeps its text: it is put in quotes first, since the parser alone
    gives '7.5' for 7.50.
    """
    return parse_object(payload, schema, F.regexp_replace(payload, BARE_NUMBER, '$1"$2"'))


def memory_array(memory: Column) -> Column:
    """Stored form of a memory reading: [Total, Used, Free] as doubles, NULL for no reading.

    32-bit values are widened, so 5.6 is stored as 5.599999904632568.
    """
    return F.when(memory.isNotNull(), F.array(
        memory["Total"].cast("double"), memory["Used"].cast("double"),
        memory["Free"].cast("double")))


def parse_document(text: Column) -> Column:
    """Parse a stored mart document (either collection) from its JSON text."""
    return F.from_json(text, schemas.MART_DOCUMENT)


def resource_payload(created_at: Column, total: Column, used: Column, free: Column,
                     cpu: Column, battery: Column) -> Column:
    """The resource message as JSON text, with every field present (NULL as JSON null)."""
    memory = F.when(total.isNotNull() & used.isNotNull() & free.isNotNull(),
                    F.struct(total.alias("Total"), used.alias("Used"), free.alias("Free")))
    return F.to_json(
        F.struct(created_at.alias("created_at"), memory.alias("memory_info"),
                 cpu.alias("cpu_usage"), battery.alias("battery_level")),
        {"ignoreNullFields": "false"},
    )
