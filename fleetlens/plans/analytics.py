"""Fleet analytics: rollups, episodes, approximations, models and templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import approx as AP
from fleetlens.operators import context as C
from fleetlens.operators import crash_risk
from fleetlens.operators import episodes as E
from fleetlens.operators import health as H
from fleetlens.operators import models as MO
from fleetlens.operators import rollups as RU
from fleetlens.operators import templates as TP
from fleetlens.session import prepare
from fleetlens.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(prepare(spark), root, name)


def package_install_base(spark: SparkSession, root: str) -> DataFrame:
    """Per package, how many devices list it as installed."""
    return RU.package_install_base(_read(spark, root, "device_lines"))


def error_counts_by_package_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and package: error lines naming it, devices and fatal lines."""
    return RU.error_counts_by_package_daily(_read(spark, root, "device_lines"))


def top_error_messages_per_package(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per package, its most frequent error messages."""
    return RU.top_error_messages_per_package(_read(spark, root, "device_lines"), k)


def low_battery_alerts(spark: SparkSession, root: str, threshold: int = 15) -> DataFrame:
    """One alert per fall of a device's battery to ``threshold`` percent or below."""
    return E.low_battery_alerts(_read(spark, root, "device_lines"), threshold)


def memory_pressure_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three or more samples above 90 percent memory use."""
    return E.memory_pressure_episodes(_read(spark, root, "device_lines"))


def crash_sessions(spark: SparkSession, root: str, gap_seconds: int = 300) -> DataFrame:
    """Sessions of error lines separated by at least five quiet minutes."""
    return E.crash_sessions(_read(spark, root, "device_lines"), gap_seconds)


def battery_drain_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily battery drop per hour for each device."""
    return E.battery_drain_rates(_read(spark, root, "device_lines"))


def late_line_report(spark: SparkSession, root: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Capture lines that arrived after later-captured lines of the same device."""
    return E.late_line_report(_read(spark, root, "device_lines"), threshold_seconds)


def approx_active_devices_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: capture rows and estimated distinct devices."""
    return AP.approx_active_devices_hourly(_read(spark, root, "device_lines"))


def approx_distinct_error_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per day and package: error lines and estimated distinct messages."""
    return AP.approx_distinct_error_messages(_read(spark, root, "device_lines"))


def approx_memory_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: quantiles of the used-memory share of resource messages."""
    return AP.approx_memory_quantiles_daily(_read(spark, root, "topic_messages"))


def approx_top_error_tags(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most frequent error tags across the fleet."""
    return AP.approx_top_error_tags(_read(spark, root, "device_lines"), k)


def battery_runout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per device, the battery trend of its last day and when it reaches zero."""
    return MO.battery_runout_forecast(_read(spark, root, "device_lines"))


def cpu_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """CPU samples scored against each device's first-week baseline."""
    return MO.cpu_anomaly_scores(_read(spark, root, "topic_messages"))


def device_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Devices grouped into usage profiles by k-means."""
    return MO.device_profile_clusters(_read(spark, root, "topic_messages"),
                                      _read(spark, root, "device_lines"), k)


def log_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Recurring error message templates and their line counts."""
    return TP.log_message_templates(_read(spark, root, "device_lines"),
                                    _read(spark, root, "topic_messages"))


def package_crash_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per day and package: error lines per device that has the package installed."""
    return RU.package_crash_rate(_read(spark, root, "device_lines"))


def resource_poll_gaps(spark: SparkSession, root: str, factor: float = E.POLL_GAP_FACTOR
                       ) -> DataFrame:
    """Per device, sample gaps longer than ``factor`` times its median poll interval."""
    return E.resource_poll_gaps(_read(spark, root, "device_lines"), factor)


def device_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per device: samples, errors, crash sessions, pressure episodes, alerts."""
    return H.device_health_summary(_read(spark, root, "device_lines"))


def error_tag_trend(spark: SparkSession, root: str, days: int = RU.TREND_DAYS) -> DataFrame:
    """Per log tag and day: error lines beside the tag's mean over the days before."""
    return RU.error_tag_trend(_read(spark, root, "device_lines"), days)


def memory_creep_per_device(spark: SparkSession, root: str, days: int = RU.TREND_DAYS
                            ) -> DataFrame:
    """Per device and day: mean used memory share beside its mean over the days before."""
    return RU.memory_creep_per_device(_read(spark, root, "device_lines"), days)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day: resource samples captured, published, resent and stored."""
    return RU.delivery_audit(_read(spark, root, "device_lines"), _read(spark, root, "topic_messages"),
                             _read(spark, root, "mart_changes"))


def model_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device model: memory use, battery drain and crash sessions."""
    return H.model_health_report(_read(spark, root, "device_lines"), _read(spark, root, "device_registry"))


def error_resource_context(spark: SparkSession, root: str) -> DataFrame:
    """Each error line with its device's memory, CPU and battery state just before it."""
    return C.error_resource_context(_read(spark, root, "device_lines"))


def fatal_error_precursors(spark: SparkSession, root: str, window_seconds: float = C.PRECURSOR_SECONDS) -> DataFrame:
    """Per error tag, how often a fatal error of the same device follows shortly after."""
    return C.fatal_error_precursors(_read(spark, root, "device_lines"), window_seconds)


def memory_pressure_culprits(spark: SparkSession, root: str) -> DataFrame:
    """Per app, its memory share while devices are under memory pressure and at other times."""
    return C.memory_pressure_culprits(_read(spark, root, "device_lines"), _read(spark, root, "process_samples"))


def crash_risk_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The risk of a fatal error on the next day, for each device and later day."""
    return crash_risk.crash_risk_forecast(_read(spark, root, "device_lines"))
