"""Alert events and threshold alarms.

Notification envelopes are unpacked with two ``from_json`` passes (envelope,
then each record's message) and formatted with column expressions.  Alarms
compute one statistic per fixed period and find runs of consecutive breaching
periods with a window over the (small) table of breaching periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.quantiles import exact_quantiles
from fraudlake.session import shared_dir

ENVELOPE_SCHEMA = "struct<Records: array<struct<Sns: struct<Message: string>>>>"
MESSAGE_SCHEMA = "struct<event_type: string, details: map<string, string>>"

# Message bodies per event type: a title line, then (label, detail key) lines.
ALERT_BODIES = {
    "FRAUD_DETECTED": ("Fraud Detected", [("Transaction ID: ", "transaction_id"), ("Amount: $", "amount"),
                                          ("Risk Score: ", "risk_score"), ("Customer ID: ", "customer_id"),
                                          ("Merchant: ", "merchant_category")]),
    "MODEL_DRIFT": ("Model Drift Detected", [("Drift Score: ", "drift_score"), ("Feature: ", "feature"),
                                             ("Threshold: ", "threshold")]),
    "RETRAINING_STARTED": ("Retraining Started", [("Job ID: ", "job_id"), ("Dataset Size: ", "dataset_size"),
                                                  ("Previous Model Version: ", "previous_version")]),
    "HIGH_RISK_PATTERN": ("High Risk Pattern Detected", [("Pattern Type: ", "pattern_type"),
                                                         ("Frequency: ", "frequency"),
                                                         ("Time Window: ", "time_window")]),
}


def unpack_alert_events(envelopes: DataFrame) -> DataFrame:
    """Every record of every readable envelope: message_id, record_index,
    event_type and details; unreadable envelopes and messages give no row."""
    env = F.from_json("envelope", ENVELOPE_SCHEMA)
    records = envelopes.select("message_id", F.posexplode(env["Records"]).alias("record_index", "r"))
    text = F.col("r.Sns.Message")
    readable = F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))
    msg = F.from_json(text, MESSAGE_SCHEMA)
    return (records.where(readable).select("message_id", F.col("record_index").cast("int"),
                                           msg["event_type"].alias("event_type"), msg["details"].alias("details")))


def _detail(key: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("details"), F.lit(key)), F.lit("None"))


def format_alerts(events: DataFrame, env: str, run_ts: dt.datetime) -> DataFrame:
    """Readable messages: a header with the environment, type and run time,
    then the type's body lines; other types get the header only and a
    missing detail prints 'None'."""
    header = F.concat(F.lit(f"[{env.upper()}] "), F.coalesce(F.col("event_type"), F.lit("None")),
                      F.lit(f" - {run_ts.strftime('%Y-%m-%d %H:%M:%S')}"))
    body = F.lit(None).cast("string")
    for kind, (title, lines) in ALERT_BODIES.items():
        text = F.concat_ws("\n", F.lit(title), *[F.concat(F.lit(label), _detail(key)) for label, key in lines])
        body = F.when(F.col("event_type") == kind, text).otherwise(body)
    message = F.when(body.isNull(), header).otherwise(F.concat(header, F.lit("\n\n"), body))
    return events.select("message_id", "record_index", "event_type", message.alias("message"))


def _period(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000))


def period_statistic(df: DataFrame, ts: str, value: Column, stat: str, seconds: int) -> DataFrame:
    """One row per non-empty period: its index and the statistic of the
    non-NULL values (count, sum, max, min or avg)."""
    v = df.select(_period(F.col(ts), seconds).alias("period"), value.alias("v")).where(F.col("v").isNotNull())
    fn = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg}[stat]
    return v.groupBy("period").agg(fn("v").cast("double").alias("value"))


def breach_runs(stats: DataFrame, name: str, op: str, threshold: float, periods: int, seconds: int) -> DataFrame:
    """Periods that breach together with the ``periods - 1`` periods just before
    them (consecutive period numbers, all non-empty)."""
    cmp = {">": F.col("value") > threshold, "<": F.col("value") < threshold}[op]
    breaching = stats.where(cmp)
    w = Window.orderBy("period")
    runs = breaching.withColumn("_run", F.col("period") - F.row_number().over(w))
    wr = Window.partitionBy("_run").orderBy("period")
    runs = runs.withColumn("_len", F.row_number().over(wr)).where(F.col("_len") >= periods)
    start = F.timestamp_micros(F.col("period") * seconds * 1_000_000)
    return runs.select(F.lit(name).alias("alarm_name"), start.alias("period_start"),
                       F.timestamp_micros((F.col("period") + 1) * seconds * 1_000_000).alias("period_end"), "value")


def state_changes(fired: DataFrame, periods: int, seconds: int, newest: dt.datetime | None) -> DataFrame:
    """An ALARM row where one alarm starts to fire and an OK row for the first
    period after, unless it still fires in the period that holds ``newest``.
    ``fired`` has the rows of ``breach_runs``."""
    number = F.row_number().over(Window.orderBy("period_start"))
    run = F.unix_seconds("period_start") - number * seconds
    runs = fired.withColumn("_run", run).groupBy("alarm_name", "_run").agg(
        F.min(F.struct("period_start", "period_end", "value")).alias("first"), F.max("period_end").alias("last_end"))
    start = F.timestamp_seconds(F.unix_seconds("first.period_start") - (periods - 1) * seconds).alias("run_start")
    on = runs.select("alarm_name", F.lit("ALARM").alias("state"), F.col("first.period_end").alias("event_ts"), start, "first.value")
    off = runs.where(F.col("last_end") <= F.lit(newest).cast("timestamp")).select(
        "alarm_name", F.lit("OK").alias("state"), F.timestamp_seconds(F.unix_seconds("last_end") + seconds).alias("event_ts"),
        start, F.lit(None).cast("double").alias("value"))
    return on.unionByName(off)


def incidents(changes: DataFrame) -> DataFrame:
    """Alarms from their first breach (``incident_start``) until recovery
    (``incident_end``, NULL while still on), from the rows of ``state_changes``."""
    on = changes.where("state = 'ALARM'").select("alarm_name", F.col("run_start").alias("incident_start"))
    off = changes.where("state = 'OK'").select("alarm_name", F.col("run_start").alias("incident_start"), F.col("event_ts").alias("incident_end"))
    return on.join(off, ["alarm_name", "incident_start"], "left")


def in_incidents(spans: DataFrame, events: DataFrame) -> DataFrame:
    """``events`` (with ``ts``), each once per incident that it falls into.
    ``spans`` has the hours that each incident touches, so both meet by hour."""
    inside = F.expr("hour = event_hour AND ts >= incident_start AND (incident_end IS NULL OR ts < incident_end)")
    return events.withColumn("event_hour", _period(F.col("ts"), 3600)).join(spans, inside)


def incident_report(found: DataFrame, requests: DataFrame, logs: DataFrame) -> DataFrame:
    """What the scoring service went through in each incident: its requests,
    failures, exact median latency of good answers and different error lines, and
    which other alarms were on at a moment of it."""
    key = ["alarm_name", "incident_start"]
    shared_dir(found.sparkSession)
    found = found.checkpoint()
    # An incident without an end reaches to the newest of all times.
    times = [df.agg(F.max(c)).first()[0] for df, c in ((requests, "ts"), (logs, "ts"), (found, "incident_start"), (found, "incident_end"))]
    newest = F.lit(max((t for t in times if t is not None), default=None)).cast("timestamp")
    hours = F.sequence(_period(F.col("incident_start"), 3600), _period(F.coalesce("incident_end", newest), 3600))
    spans = found.withColumn("hour", F.explode(hours))
    served = in_incidents(spans, requests.select("ts", "status_code", "latency_ms"))
    counts = served.groupBy(key).agg(F.count(F.lit(1)).alias("request_count"), F.count_if(F.col("status_code") != 200).alias("failed_count"))
    good = served.where("status_code = 200 AND latency_ms IS NOT NULL AND NOT isnan(latency_ms)").select(*key, "latency_ms")
    medians = exact_quantiles(good, key, "latency_ms", [0.5]).select(*key, F.col("quantile").alias("median_latency_ms"))
    errors = in_incidents(spans, logs.where("level = 'ERROR'").distinct()).groupBy(key).agg(F.count(F.lit(1)).alias("error_lines"))
    other = spans.select("hour", F.col("alarm_name").alias("other"), F.col("incident_start").alias("start"), F.col("incident_end").alias("end"))
    together = F.expr("alarm_name != other AND (incident_end IS NULL OR start < incident_end) AND (end IS NULL OR incident_start < end)")
    others = (spans.join(other, "hour").where(together).groupBy(key).agg(F.sort_array(F.collect_set("other")).alias("other_alarms")))
    report = found
    for part in (counts, medians, errors, others):
        report = report.join(part, key, "left")
    none = F.array().cast("array<string>")
    return report.select(*key, "incident_end", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("request_count", "failed_count")],
                         "median_latency_ms", F.coalesce("error_lines", F.lit(0)).alias("error_lines"), F.coalesce("other_alarms", none).alias("other_alarms"))
