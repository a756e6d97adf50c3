"""Fixed schemas of the inputs and records.

Nothing is inferred: every reader and JSON parser uses one of these, so that a malformed
file or payload becomes NULL fields instead of a changed schema.
"""

from pyspark.sql import types as T

# Raw capture text, one row per line read from a device.
DEVICE_LINES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("line", T.StringType()),
])

# The record shape of a broker topic (the Kafka source schema).
TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Process rows of `top` snapshots.
PROCESS_SAMPLES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("pid", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("cpu_pct", T.DoubleType()),
    T.StructField("mem_pct", T.DoubleType()),
    T.StructField("name", T.StringType()),
])

# Change events of the document store that holds the two mart collections.
MART_CHANGES = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("clusterTime", T.LongType()),
    T.StructField("clusterInc", T.LongType()),
    T.StructField("documentKey", T.StringType()),
    T.StructField("fullDocument", T.StringType()),
    T.StructField("coll", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("operationType", T.StringType()),
    T.StructField("wallTime", T.TimestampType()),
])

# The resource message the collector publishes. Memory is read as 32-bit floats,
# as the mart job always has; CPU and battery stay text.
RESOURCE_MESSAGE = (
    "created_at string, memory_info struct<Total:float, Used:float, Free:float>, "
    "cpu_usage string, battery_level string"
)

# The same message read for analytics: memory at full double precision.
RESOURCE_MESSAGE_DOUBLE = (
    "created_at string, memory_info struct<Total:double, Used:double, Free:double>, "
    "cpu_usage string, battery_level string"
)

# A stored mart document (either collection), as JSON text in the change feed.
MART_DOCUMENT = (
    "device_id string, seq bigint, ingested_at string, created_at string, "
    "memory_info array<double>, cpu_usage string, battery_level string, "
    "raw_log string, Date string, Time string, LogType string, ErrorMessage string"
)

# Topic and collection names of the deployment.
RESOURCE_TOPIC = "Android_System_Resource"
ERROR_TOPIC = "Android_Error_Log"
RESOURCE_COLLECTION = "AndroidResourceMonitoring"
ERROR_COLLECTION = "AndroidErrorLogMonitoring"
MART_DATABASE = "AndroidLogDataMart"

# Feed tags of the live dashboard: resource events and error-log events. The error feed
# has always been tagged "memory_info"; callers may rename both.
RESOURCE_FEED_TAG = "resource_info"
ERROR_FEED_TAG = "memory_info"

CHANNELS = ("top", "cpuinfo", "battery", "logcat", "packages")

# Rows of the two mart tables, by collection.
_MART_ROW = "device_id string, partition int, seq bigint, ingested_at timestamp, "
MART_ROWS = {
    RESOURCE_COLLECTION: _MART_ROW + "created_at string, memory_info array<double>, cpu_usage string, battery_level string",
    ERROR_COLLECTION: _MART_ROW + "raw_log string, Date string, Time string, LogType string, ErrorMessage string",
}

# The live feed of documents stored in the marts.
LIVE_FEED = ("feed string, coll string, partition int, seq bigint, device_id string, wall_time timestamp, payload string")

# Polls and alerts that streams keep.
POLLS = "device_id string, seq bigint, trigger_line string, trigger_at timestamp, cpu_line string, battery_line string"
ALERTS = "device_id string, start_seq bigint, start_at timestamp, min_level bigint, end_seq bigint"
STATUS = ("device_id string, seq bigint, time string, cpu string, battery string, total_gb string, used_gb string, "
          "free_gb string")
