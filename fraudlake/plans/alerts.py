"""Alert messages and threshold alarms over logs and monitoring points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators import alerts
from fraudlake.session import run_dir
from fraudlake.sources.tables import read_table

# Alarms: name, statistic per period, comparison, threshold, periods in a row, period seconds.
ALARMS = [
    ("high_risk_alerts", "count", ">", 10.0, 5, 300),
    ("errors", "sum", ">", 10.0, 2, 300),
    ("drift", "max", ">", 0.3, 1, 300),
    ("accuracy", "avg", "<", 0.95, 2, 3600),
]


def alert_messages(spark: SparkSession, root: str, env: str = "dev",
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Notification envelopes unpacked into readable alert messages."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    events = alerts.unpack_alert_events(read_table(spark, root, "alert_envelopes"))
    return alerts.format_alerts(events, env, run_ts)


def threshold_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Alarm periods: statistics that breach their threshold for enough
    consecutive periods."""
    logs = read_table(spark, root, "app_logs")
    metrics = read_table(spark, root, "model_metrics")
    hit = (F.col("level") == "ALERT") & F.col("message").contains("High Risk")
    inputs = {
        "high_risk_alerts": (logs.where(hit), F.lit(1)),
        "errors": (metrics.where(F.col("metric_name") == "error_count"), F.col("value")),
        "drift": (metrics.where(F.col("metric_name") == "drift_score"), F.col("value")),
        "accuracy": (metrics.where(F.col("metric_name") == "accuracy"), F.col("value")),
    }
    out = None
    for name, stat, op, threshold, periods, seconds in ALARMS:
        df, value = inputs[name]
        stats = alerts.period_statistic(df, "ts", value, stat, seconds)
        fired = alerts.breach_runs(stats, name, op, threshold, periods, seconds)
        out = fired if out is None else out.unionByName(fired)
    return out


def threshold_alarm_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """When each alarm went on and when it recovered, also written to ``out`` as
    JSON events.  An alarm that fires in its table's last period is still on."""
    last = {name: read_table(spark, root, name).agg(F.max("ts")).first()[0] for name in ("app_logs", "model_metrics")}
    changes = None
    for name, _, _, _, periods, seconds in ALARMS:
        fired = threshold_alarms(spark, root).where(F.col("alarm_name") == name)
        newest = last["app_logs" if name == "high_risk_alerts" else "model_metrics"]
        found = alerts.state_changes(fired, periods, seconds, newest)
        changes = found if changes is None else changes.unionByName(found)
    out = out or run_dir(spark, "threshold_alarm_state")
    changes.write.mode("overwrite").parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    changes.select(F.lit("ALARM_STATE_CHANGED").alias("event_type"), "*").write.mode("overwrite").json(f"{out}/events")
    return changes


def incident_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What the scoring service went through during each monitoring alarm."""
    found = alerts.incidents(threshold_alarm_state(spark, root, out))
    return alerts.incident_report(found, read_table(spark, root, "scoring_requests"), read_table(spark, root, "app_logs"))


THRESHOLD_ALARMS_SQL = """
WITH stats AS (
  SELECT 'high_risk_alerts' AS alarm_name, 300 AS secs, 5 AS runs, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS p,
         CAST(count(*) AS DOUBLE) AS value
  FROM app_logs WHERE level = 'ALERT' AND contains(message, 'High Risk') GROUP BY 4
  UNION ALL SELECT 'errors', 300, 2, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT), sum(value)
  FROM model_metrics WHERE metric_name = 'error_count' AND value IS NOT NULL GROUP BY 4
  UNION ALL SELECT 'drift', 300, 1, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT), max(value)
  FROM model_metrics WHERE metric_name = 'drift_score' AND value IS NOT NULL GROUP BY 4
  UNION ALL SELECT 'accuracy', 3600, 2, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT), avg(value)
  FROM model_metrics WHERE metric_name = 'accuracy' AND value IS NOT NULL GROUP BY 4),
b AS (SELECT * FROM stats WHERE (alarm_name = 'accuracy' AND value < 0.95)
      OR (alarm_name = 'high_risk_alerts' AND value > 10) OR (alarm_name = 'errors' AND value > 10)
      OR (alarm_name = 'drift' AND value > 0.3)),
g AS (SELECT *, p - row_number() OVER (PARTITION BY alarm_name ORDER BY p) AS grp FROM b),
r AS (SELECT *, row_number() OVER (PARTITION BY alarm_name, grp ORDER BY p) AS len FROM g)
SELECT alarm_name, make_timestamptz(p * secs * 1000000) AS period_start,
       make_timestamptz((p + 1) * secs * 1000000) AS period_end, value
FROM r WHERE len >= runs
"""

THRESHOLD_ALARM_STATE_SQL = "WITH fired AS (" + THRESHOLD_ALARMS_SQL + """),
f AS (SELECT *, period_end - period_start AS len,
        CASE alarm_name WHEN 'high_risk_alerts' THEN 4 WHEN 'drift' THEN 0 ELSE 1 END AS before,
        CASE alarm_name WHEN 'high_risk_alerts' THEN (SELECT max(ts) FROM app_logs)
          ELSE (SELECT max(ts) FROM model_metrics) END AS newest FROM fired),
e AS (SELECT * FROM f WHERE NOT EXISTS (
        SELECT 1 FROM fired p WHERE p.alarm_name = f.alarm_name AND p.period_end = f.period_start)),
o AS (SELECT * FROM f WHERE newest >= period_end AND NOT EXISTS (
        SELECT 1 FROM fired p WHERE p.alarm_name = f.alarm_name AND p.period_start = f.period_end))
SELECT alarm_name, 'ALARM' AS state, period_end AS event_ts, period_start - before * len AS run_start, value FROM e
UNION ALL SELECT alarm_name, 'OK', period_end + len,
  (SELECT max(e.period_start - e.before * e.len) FROM e WHERE e.alarm_name = o.alarm_name AND e.period_start <= o.period_start),
  NULL FROM o
"""

INCIDENT_REPORT_SQL = "WITH state AS (" + THRESHOLD_ALARM_STATE_SQL + """),
i AS (SELECT a.alarm_name, a.run_start AS s, o.event_ts AS e FROM state a
      LEFT JOIN state o ON o.state = 'OK' AND o.alarm_name = a.alarm_name AND o.run_start = a.run_start WHERE a.state = 'ALARM'),
r AS (SELECT alarm_name, s, count(*) AS request_count, count(*) FILTER (WHERE status_code <> 200) AS failed_count,
        median(latency_ms) FILTER (WHERE status_code = 200 AND NOT isnan(latency_ms)) AS median_latency_ms
      FROM i JOIN scoring_requests q ON q.ts >= s AND (e IS NULL OR q.ts < e) GROUP BY 1, 2),
l AS (SELECT alarm_name, s, count(*) AS error_lines FROM i
      JOIN (SELECT DISTINCT * FROM app_logs WHERE level = 'ERROR') g ON g.ts >= s AND (e IS NULL OR g.ts < e) GROUP BY 1, 2),
o AS (SELECT i.alarm_name, i.s, list_sort(list(DISTINCT j.alarm_name)) AS other_alarms FROM i
      JOIN i j ON j.alarm_name <> i.alarm_name AND (i.e IS NULL OR j.s < i.e) AND (j.e IS NULL OR i.s < j.e) GROUP BY 1, 2)
SELECT alarm_name, s AS incident_start, e AS incident_end, coalesce(request_count, 0) AS request_count, coalesce(failed_count, 0) AS failed_count,
  median_latency_ms, coalesce(error_lines, 0) AS error_lines, coalesce(other_alarms, []) AS other_alarms
FROM i LEFT JOIN r USING (alarm_name, s) LEFT JOIN l USING (alarm_name, s) LEFT JOIN o USING (alarm_name, s)
"""
