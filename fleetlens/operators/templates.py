"""Message templates of error logs: variable parts masked, lines counted per template.

Masking is a chain of regular-expression replacements (JVM-side), so mining is one
partially aggregated grouping however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import codecs, text
from fleetlens.operators import episodes as E
from fleetlens.operators import messages as M

# Variable parts of a message, masked in this order: quoted text, hexadecimal values,
# dotted names (packages, classes, hosts), then remaining digit runs.
MASKS = (
    (r'"[^"]*"', '"<*>"'),
    (r"0x[0-9A-Fa-f]+", "<hex>"),
    (r"\b[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)+\b", "<name>"),
    (r"[0-9]+", "<num>"),
)


def template_of(message: Column) -> Column:
    """A message with its variable parts masked."""
    for pattern, token in MASKS:
        message = F.regexp_replace(message, pattern, token)
    return message


def log_message_templates(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Templates of error messages from device logs and the error topic.

    Device error lines (E and F) and decoded error-topic records are split into tag and
    message; per tag and template: lines from each source, distinct devices, and one
    example message.
    """
    device = (E.error_lines(lines)
              .select("device_id", F.lit("device").alias("source"), "line"))
    topic = (M.decode_payloads(messages, schemas.ERROR_TOPIC)
             .select("device_id", F.lit("topic").alias("source"),
                     codecs.decode_json_string(F.col("payload")).alias("line")))
    both = (device.unionByName(topic)
            .select("device_id", "source", text.error_tag("line").alias("tag"),
                    text.strip(text.error_message("line")).alias("message"))
            .where(F.col("message").isNotNull()))
    return (both.groupBy("tag", template_of(F.col("message")).alias("template"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("source") == "device").alias("device_lines"),
                 F.count_if(F.col("source") == "topic").alias("topic_records"),
                 F.count_distinct("device_id").alias("devices"),
                 F.min("message").alias("example")))
