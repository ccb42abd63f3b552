"""Host telemetry: utilisation, memory alerts and the heaviest processes.

Memory use is ``100 * (total - available) / total`` in integer arithmetic,
truncated toward zero, and a sample alerts only above the threshold, so
80.9% does not alert at 80. Missing readings mark a sample ``invalid``
instead of stopping the job. Exact duplicate samples count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.plans.carrying import running_max
from tillpoint.session import stored

MEMORY_THRESHOLD = 80
TOP_PROCESSES = 9


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per sample: copies share every value, so a hash ``distinct``
    removes them, combined map-side before the shuffle."""
    return samples.distinct()


def _readings(samples: DataFrame) -> DataFrame:
    """Distinct samples without their process lists, which are then neither read nor shuffled."""
    return distinct_samples(
        samples.select("sample_id", "host", "ts", "cpu_idle", "mem_total_kb", "mem_available_kb", "disk_pct")
    )


def classify(samples: DataFrame, threshold: int = MEMORY_THRESHOLD) -> DataFrame:
    """Add ``cpu_pct``, ``mem_pct`` (INT, null when invalid) and ``state``."""
    total, avail = F.col("mem_total_kb"), F.col("mem_available_kb")
    invalid = total.isNull() | (total == 0) | avail.isNull()
    # Integral division, truncated toward zero.
    mem = F.when(~invalid, F.expr("(100 * (mem_total_kb - mem_available_kb)) div mem_total_kb")).cast("int")
    state = (
        F.when(invalid, F.lit("invalid"))
        .when(mem > F.lit(threshold), F.lit("alert"))
        .otherwise(F.lit("ok"))
    )
    return samples.withColumn("cpu_pct", F.lit(100.0) - F.col("cpu_idle")).withColumn(
        "mem_pct", mem
    ).withColumn("state", state)


def utilization_alerts(samples: DataFrame, threshold: int = MEMORY_THRESHOLD) -> DataFrame:
    """Per distinct sample: usage figures and ``ok``/``alert``/``invalid``."""
    return classify(_readings(samples), threshold).select(
        "sample_id", "host", "ts", "cpu_pct", "mem_pct", "disk_pct", "state"
    )


def top_processes_on_alert(samples: DataFrame, n: int = TOP_PROCESSES, threshold: int = MEMORY_THRESHOLD) -> DataFrame:
    """The ``n`` processes using most memory in each alerting sample.

    Order: mem_pct descending (nulls last), pid, command. The process list
    is sorted inside the row with ``array_sort`` and sliced, so no shuffle
    or window is needed beyond the de-duplication.
    """
    alerts = distinct_samples(classify(samples, threshold).where(F.col("state") == "alert"))

    def cmp(a, b):
        return (
            F.when(a["mem_pct"].isNull() & b["mem_pct"].isNotNull(), F.lit(1))
            .when(a["mem_pct"].isNotNull() & b["mem_pct"].isNull(), F.lit(-1))
            .when(a["mem_pct"] > b["mem_pct"], F.lit(-1))
            .when(a["mem_pct"] < b["mem_pct"], F.lit(1))
            .when(a["pid"] < b["pid"], F.lit(-1))
            .when(a["pid"] > b["pid"], F.lit(1))
            .when(a["command"] < b["command"], F.lit(-1))
            .when(a["command"] > b["command"], F.lit(1))
            .otherwise(F.lit(0))
        )

    ranked = F.slice(F.array_sort(F.filter("processes", lambda p: p.isNotNull()), cmp), 1, n)
    return alerts.select("sample_id", "host", "ts", F.posexplode(ranked).alias("pos", "p")).select(
        "sample_id", "host", "ts",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("p.pid").alias("pid"), F.col("p.command").alias("command"),
        F.col("p.mem_pct").alias("mem_pct"), F.col("p.cpu_pct").alias("cpu_pct"),
    )


def host_alert_rate(samples: DataFrame, threshold: int = MEMORY_THRESHOLD) -> DataFrame:
    """Samples, alerts, invalid readings and the alert share of valid samples per host."""
    c = classify(_readings(samples), threshold)
    agg = c.groupBy("host").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("state") == "alert", 1)).alias("alerts"),
        F.count(F.when(F.col("state") == "invalid", 1)).alias("invalid"),
    )
    valid = F.col("samples") - F.col("invalid")
    return agg.withColumn("alert_share", F.when(valid > 0, F.col("alerts") / valid))


def host_daily_memory_peak(samples: DataFrame, threshold: int = MEMORY_THRESHOLD) -> DataFrame:
    """Per host and calendar day of ``ts``: distinct samples, valid ones, peak memory use and alerts."""
    c = classify(_readings(samples), threshold)
    return c.groupBy("host", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("mem_pct").alias("valid"),
        F.max("mem_pct").alias("peak_mem_pct"),
        F.count(F.when(F.col("state") == "alert", 1)).alias("alerts"),
    )


def host_memory_incidents(samples: DataFrame, threshold: int = MEMORY_THRESHOLD) -> DataFrame:
    """Successive memory alerts of a host as one incident: its first sample, start, last alert, alerts and peak.

    Samples are taken in order of ``ts``, then ``sample_id``. Only an ``ok`` sample ends an incident; invalid ones neither
    end it nor count. All alerts since the same ``ok`` sample belong together.
    """
    states = classify(_readings(samples), threshold).where(F.col("state") != "invalid")
    states = stored(states.select("sample_id", "host", "ts", "mem_pct", "state"), "host_states")
    ok = F.when(F.col("state") == "ok", F.struct("ts", "sample_id"))
    since = running_max(states, ["host"], F.to_date("ts"), ["ts", "sample_id"], ok, "last_ok")
    return (
        since.where(F.col("state") == "alert")
        .groupBy("host", "last_ok")
        .agg(
            F.min(F.struct("ts", "sample_id")).alias("first"),
            F.max("ts").alias("last_alert_at"),
            F.count(F.lit(1)).alias("alerts"),
            F.max("mem_pct").alias("peak_mem_pct"),
        )
        .select(F.col("first.sample_id").alias("first_sample_id"), "host", F.col("first.ts").alias("started_at"), "last_alert_at", "alerts", "peak_mem_pct")
    )
