"""Data-quality and host-telemetry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import quality as Q
from tillpoint.operators import telemetry as TM
from tillpoint.session import new_output_dir
from tillpoint.sources.tables import read_table


def normalize_publisher_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.normalize_publisher_dates(read_table(spark, base_dir, "date_feed")).select(
        "item_id", "source", "date_text", "pub_date"
    )


def expand_date_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.expand_date_ranges(read_table(spark, base_dir, "date_periods"))


def period_day_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.period_day_coverage(read_table(spark, base_dir, "date_periods"))


def merged_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest periods that cover the same days."""
    return Q.merged_periods(read_table(spark, base_dir, "date_periods"))


def plate_region_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cars registered again under the same plate number in another region."""
    return Q.plate_region_changes(read_table(spark, base_dir, "plate_registrations"))


def repaired_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plates that are valid once their Latin look-alike letters are replaced."""
    return Q.repaired_plates(read_table(spark, base_dir, "vehicles"))


def validate_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.validate_plates(read_table(spark, base_dir, "vehicles")).select(
        "vehicle_id", "plate", "is_valid", "plate_number", "region"
    )


def valid_plates_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.valid_plates_by_region(read_table(spark, base_dir, "vehicles"))


def shared_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.shared_plates(read_table(spark, base_dir, "vehicles"))


def collapse_repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.collapse_repeated_words(read_table(spark, base_dir, "text_notes")).select("note_id", "clean_text")


def top_processes_on_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    return TM.top_processes_on_alert(read_table(spark, base_dir, "host_samples"))


def host_alert_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return TM.host_alert_rate(read_table(spark, base_dir, "host_samples"))


def host_memory_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successive memory alerts of each host as incidents."""
    return TM.host_memory_incidents(read_table(spark, base_dir, "host_samples"))


def host_daily_memory_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return TM.host_daily_memory_peak(read_table(spark, base_dir, "host_samples"))


def host_memory_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every sample's state to a monitor log and the top processes of alerts."""
    out = new_output_dir(spark, "host_memory_monitor")
    samples = read_table(spark, base_dir, "host_samples")
    TM.utilization_alerts(samples).write.mode("errorifexists").parquet(f"{out}/monitor_log")
    TM.top_processes_on_alert(samples).write.mode("errorifexists").parquet(f"{out}/top_processes")
    return spark.read.parquet(f"{out}/monitor_log")
