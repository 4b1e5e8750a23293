"""Where fraud comes from and how well it is caught: compromised merchants,
risk spread over shared devices, and how fast analyses flag fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.time import micros, utc_date
from fraudlake.operators.graph import component_labels
from fraudlake.operators.quantiles import exact_quantiles
from fraudlake.operators.windows import time_sliced
from fraudlake.session import shared_dir

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def points_of_compromise(tx: DataFrame, days: int = 30) -> DataFrame:
    """Merchants by the share of their cards that turned fraudulent elsewhere
    within ``days`` after a legitimate purchase there.

    The frauds after a purchase are summed up by their smallest and greatest
    merchant, which tells whether one lies elsewhere without pairing
    purchases and frauds."""
    shared_dir(tx.sparkSession)
    is_fraud = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    rows = tx.where("card_id IS NOT NULL AND ts IS NOT NULL").select(
        "card_id", "merchant_id", micros(F.col("ts")).alias("at"), is_fraud.alias("fraud"),
        F.when(is_fraud, F.col("merchant_id")).alias("fraud_at"))
    soon = Window.partitionBy("card_id").orderBy("at").rangeBetween(1, days * DAY_MICROS)
    elsewhere = (F.min("fraud_at").over(soon) != F.col("merchant_id")) | (F.max("fraud_at").over(soon) != F.col("merchant_id"))
    cards = (rows.withColumn("hit", F.coalesce(elsewhere, F.lit(False))).where("NOT fraud")
             .groupBy("merchant_id", "card_id").agg(F.max("hit").alias("hit")))
    merchants = cards.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("card_count"), F.count_if("hit").alias("compromised_cards")).checkpoint()
    total = merchants.agg(F.sum("compromised_cards").alias("hit"), F.sum("card_count").alias("cards")).first()
    rate = F.col("compromised_cards") / F.col("card_count")
    lift = rate / F.lit(total["hit"] / total["cards"]) if total["hit"] else F.lit(None).cast("double")
    return merchants.select("*", rate.alias("compromised_rate"), lift.alias("lift"))


def spread_risk(links: DataFrame, seeds: DataFrame, rounds: int = 20, restart: float = 0.15) -> DataFrame:
    """Closeness of cards to known fraud: a random walk over shared devices
    that returns to the seed cards with probability ``restart``.

    ``links`` has ``card_id`` and ``device_id``, ``seeds`` has ``card_id``.
    Scores sum to 1; without seeds all are 0.  Every fifth round is
    checkpointed, which keeps plans short."""
    shared_dir(links.sparkSession)
    links = links.select("card_id", "device_id").distinct().checkpoint()
    devices = links.groupBy("card_id").agg(F.count(F.lit(1)).alias("devices"))
    cards = links.groupBy("device_id").agg(F.count(F.lit(1)).alias("cards"))
    edges = links.join(devices, "card_id").join(cards, "device_id").checkpoint()
    marked = devices.select("card_id").join(seeds.select("card_id", F.lit(True).alias("is_seed")).distinct(), "card_id", "left")
    marked = marked.select("card_id", F.coalesce("is_seed", F.lit(False)).alias("is_seed")).checkpoint()
    count = marked.where("is_seed").count()
    start = marked.withColumn("start", F.when(F.col("is_seed"), 1 / max(count, 1)).otherwise(0.0))
    scores = start.select("card_id", F.col("start").alias("risk_score"))
    for number in range(1, rounds + 1):
        given = edges.join(scores, "card_id").groupBy("device_id").agg(F.sum(F.col("risk_score") / F.col("devices")).alias("given"))
        got = edges.join(given, "device_id").groupBy("card_id").agg(F.sum(F.col("given") / F.col("cards")).alias("got"))
        scores = start.join(got, "card_id").select(
            "card_id", (restart * F.col("start") + (1 - restart) * F.col("got")).alias("risk_score"))
        if number % 5 == 0:
            scores = scores.checkpoint()
    return marked.join(scores, "card_id")


def detection_delay(tx: DataFrame, analyses: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per day: frauds, how many were scored and flagged, the exact median of
    the seconds until the first flag, the amount missed and the false alarms."""
    shared_dir(tx.sparkSession)
    score = F.when(~F.isnan("risk_score"), F.col("risk_score"))
    seen = analyses.groupBy("transaction_id").agg(
        F.count(score).alias("scores"), F.count_if(score > threshold).alias("flags"),
        F.min(F.when(score > threshold, F.col("analysis_timestamp"))).alias("flagged_at"))
    rows = tx.where("ts IS NOT NULL").join(seen, "transaction_id", "left").select(
        utc_date(F.col("ts")).alias("date"), F.coalesce(F.col("is_fraud") == 1, F.lit(False)).alias("fraud"),
        (F.coalesce("scores", F.lit(0)) > 0).alias("scored"), (F.coalesce("flags", F.lit(0)) > 0).alias("flagged"),
        F.when(~F.isnan("amount"), F.col("amount")).alias("amount"),
        (F.greatest(micros(F.col("flagged_at")) - micros(F.col("ts")), F.lit(0)) / 1e6).alias("delay"),
        F.col("flagged_at").isNotNull().alias("timed")).checkpoint()
    days = rows.groupBy("date").agg(
        F.count_if("fraud").alias("fraud_count"), F.count_if(F.expr("fraud AND NOT scored")).alias("unscored_count"),
        F.count_if(F.expr("fraud AND flagged")).alias("detected_count"),
        F.coalesce(F.sum(F.expr("CASE WHEN fraud AND NOT flagged THEN amount END")), F.lit(0.0)).alias("missed_amount"),
        F.count_if(F.expr("flagged AND NOT fraud")).alias("false_alarm_count"))
    medians = exact_quantiles(rows.where("fraud AND timed").select("date", "delay"), ["date"], "delay", [0.5])
    return days.join(medians.select("date", F.col("quantile").alias("median_delay_seconds")), "date", "left").select(
        "date", "fraud_count", "unscored_count", "detected_count", "median_delay_seconds", "missed_amount", "false_alarm_count")


def daily_deliveries(tx: DataFrame) -> DataFrame:
    """What was known of each transaction at the end of every day on which a
    delivery of it arrived: the day's latest delivery."""
    order = ["ingest_ts", "ts", "amount", "is_fraud"]
    latest = F.max(F.struct(*order)).alias("latest")
    return (tx.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id", utc_date(F.col("ingest_ts")).alias("report_date")).agg(latest)
            .select("transaction_id", *[f"latest.{c}" for c in order]))


def restatements(daily: DataFrame) -> DataFrame:
    """How the counts of each event date changed from report to report.

    Each new state of a transaction adds to its event date and takes the state
    before away from the date that had it, so only changes are summed."""
    report_date = utc_date(F.col("ingest_ts"))
    state = F.struct(utc_date(F.col("ts")).alias("event_date"), F.coalesce(F.col("is_fraud") == 1, F.lit(False)).cast("int").alias("fraud"))
    states = daily.select("transaction_id", report_date.alias("report_date"), state.alias("now"))
    before = F.lag("now").over(Window.partitionBy("transaction_id").orderBy("report_date"))
    steps = F.explode(F.array(F.struct("now.*", F.lit(1).alias("sign")), F.struct("before.*", F.lit(-1).alias("sign"))))
    changes = (states.withColumn("before", before).select("report_date", steps.alias("step")).where("step.event_date IS NOT NULL")
               .groupBy("step.event_date", "report_date")
               .agg(F.sum("step.sign").alias("transactions_change"), F.sum(F.expr("step.sign * step.fraud")).alias("fraud_change"))
               .where("transactions_change != 0 OR fraud_change != 0"))
    so_far = Window.partitionBy("event_date").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("event_date", "report_date", F.sum("transactions_change").over(so_far).alias("total_transactions"),
                          F.sum("fraud_change").over(so_far).alias("fraud_count"), "transactions_change", "fraud_change")


def fraud_cases(frauds: DataFrame, devices: DataFrame, hours: int = 24) -> DataFrame:
    """Frauds grouped into cases: those on the same card, customer or device at
    most ``hours`` apart belong together, and so do chains of them.

    ``frauds`` has a unique ``transaction_id``, ``ts``, ``card_id``,
    ``customer_id`` and ``amount``; ``devices`` has ``transaction_id`` and
    ``device_id``.  Frauds of one key are first counted into slots of ``hours``:
    a slot's frauds are all linked, and two neighbouring slots are if the last of
    the one and the first of the other are.  So a key with very many frauds is
    never sorted in one task, and no pairs are formed."""
    shared_dir(frauds.sparkSession)
    span = hours * HOUR_MICROS
    frauds = frauds.select("transaction_id", "ts", "card_id", "customer_id", "amount").checkpoint()
    at = frauds.withColumn("at", micros("ts"))
    owners = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("card_id", "customer_id")]))
    used = devices.select("transaction_id", F.struct(F.lit("device_id").alias("kind"), F.col("device_id").alias("value")).alias("key")).distinct()
    keys = (at.select("transaction_id", "at", owners.alias("key")).unionByName(at.select("transaction_id", "at").join(used, "transaction_id"))
            .where("key.value IS NOT NULL").withColumn("slot", F.floor(F.col("at") / span)))
    in_time = Window.partitionBy("key").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > span, F.lit(True))
    chains = (keys.groupBy("key", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .withColumn("starts", starts.cast("int")).select("key", "slot", F.sum("starts").over(in_time).alias("chain")))
    links = keys.join(chains, ["key", "slot"]).select("transaction_id", F.struct("key", "chain").alias("chain"))
    labels = component_labels(links, "transaction_id", "chain")
    members = frauds.join(labels, "transaction_id", "left").withColumn("case_id", F.coalesce("label", "transaction_id"))
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    cases = members.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("case_size"), F.min("ts").alias("case_start"), F.max("ts").alias("case_end"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("case_amount"))
    return members.select("transaction_id", "case_id").join(cases, "case_id").select("transaction_id", *cases.columns)


def impossible_travel(tx: DataFrame, merchants: DataFrame, max_hours: float = 2) -> DataFrame:
    """Purchases in another country than the card's purchase just before, at most
    ``max_hours`` earlier.

    ``merchants`` is the history of merchant versions: where a merchant was at
    the time of the purchase counts.  The country is what follows the last comma
    of a location; purchases without one are passed over."""
    country = F.upper(F.trim(F.substring_index("location", ",", -1)))
    places = (merchants.where(F.col("location").contains(",")).withColumn("country", country).where("country != ''")
              .select(F.col("merchant_id").alias("seller"), "valid_from", "valid_to", "country"))
    then = F.expr("merchant_id = seller AND ts >= valid_from AND (valid_to IS NULL OR ts < valid_to)")
    located = tx.where("card_id IS NOT NULL").join(places, then).select("transaction_id", "card_id", "ts", "country")
    span = int(max_hours * HOUR_MICROS)
    before = F.lag(F.struct("transaction_id", "ts", "country", "_t")).over(Window.partitionBy("card_id", "_slice").orderBy("_t", "transaction_id"))
    return (time_sliced(located, "ts", max(span, HOUR_MICROS)).withColumn("before", before)
            .where(F.col("_own") & (F.col("country") != F.col("before.country")) & (F.col("_t") - F.col("before._t") <= span))
            .select("transaction_id", "card_id", "ts", "country", F.col("before.transaction_id").alias("previous_transaction_id"),
                    F.col("before.ts").alias("previous_ts"), F.col("before.country").alias("previous_country")))
