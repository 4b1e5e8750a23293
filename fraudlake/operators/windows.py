"""Time-window features per card, merchant, customer and device.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so
one hot card or merchant holding a large share of the rows would stall the
job.  Two layouts avoid that:

* **Time slices** for trailing frames of bounded length (``span``): each row
  is placed in its slice ``floor(t / span)`` and copied, as context only, into
  the next slice.  A window partitioned by (key, slice) then sees every row of
  the trailing frame, and a hot key is spread over as many tasks as it has
  slices.  Cost: each row is shuffled twice.
* **Running totals** for frames that reach back to the beginning: only keys with
  very many rows are cut, into hours, and get the totals of their earlier hours
  from a small table.  Cost: each row is shuffled once.

All frames order by epoch microseconds, so "strictly earlier" is the range
frame ending at -1 microsecond and rows at the same instant never see each
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.numeric import is_fraud_flag, usable_amount

MICROS_PER_DAY = 86_400 * 1_000_000
DAY = MICROS_PER_DAY
HOUR = 3_600 * 1_000_000

# Rows of a key that one task may order for its running totals.
BUSY_ROWS = 1_000_000


def _t(ts: str = "ts") -> Column:
    return F.unix_micros(F.col(ts))


def time_sliced(df: DataFrame, ts: str, span_us: int) -> DataFrame:
    """Rows with ``_slice`` and ``_own``: each row once in its own slice
    (``_own`` true) and once as context in the following slice."""
    own = F.floor(F.col("_t") / span_us)
    copies = df.withColumn("_t", _t(ts)).select("*", F.posexplode(F.array(own, own + 1)).alias("_copy", "_slice"))
    return copies.withColumn("_own", F.col("_copy") == 0).drop("_copy")


def trailing_window(keys: list[str], lo_us: int, hi_us: int = -1):
    """Frame over rows of the same key and slice with t in [t + lo, t + hi]."""
    return Window.partitionBy(*keys, "_slice").orderBy("_t").rangeBetween(lo_us, hi_us)


def rolling_amount_features(current: DataFrame, days: tuple[int, ...] = (1, 3, 7, 30)) -> DataFrame:
    """Per card trailing count, mean, sample std and max of usable amounts
    over [ts - d days, ts) for each d, from strictly earlier rows only."""
    rows = current.where(F.col("card_id").isNotNull() & F.col("ts").isNotNull()).select(
        "transaction_id", "card_id", "ts", usable_amount().alias("_amt"))
    sliced = time_sliced(rows, "ts", max(days) * DAY)
    cols = {}
    for d in days:
        w = trailing_window(["card_id"], -d * DAY, -1)
        cols.update({f"cnt_{d}d": F.count("_amt").over(w), f"avg_{d}d": F.avg("_amt").over(w),
                     f"std_{d}d": F.stddev_samp("_amt").over(w), f"max_{d}d": F.max("_amt").over(w)})
    out = sliced.withColumns(cols).where(F.col("_own"))
    names = [f"{s}_{d}d" for d in days for s in ("cnt", "avg", "std", "max")]
    return out.select("transaction_id", "card_id", "ts", *names)


def apply_fraud_rules(current: DataFrame, cap: float = 10_000.0, min_gap_seconds: int = 60,
                      z: float = 3.0, history_days: int = 30, min_history: int = 5) -> DataFrame:
    """Rule flags per transaction: amount above ``cap``; an earlier use of the
    same card less than ``min_gap_seconds`` before; amount more than ``z``
    sample deviations above the card's mean over the previous
    ``history_days`` (needing ``min_history`` usable amounts)."""
    rows = current.where(F.col("card_id").isNotNull() & F.col("ts").isNotNull()).select(
        "transaction_id", "card_id", "ts", "amount", usable_amount().alias("_amt"))
    span = max(history_days * DAY, min_gap_seconds * 1_000_000)
    sliced = time_sliced(rows, "ts", span)
    hist = trailing_window(["card_id"], -history_days * DAY, -1)
    gap = trailing_window(["card_id"], -(min_gap_seconds * 1_000_000) + 1, -1)
    flagged = sliced.withColumns({
        "_recent": F.count(F.lit(1)).over(gap),
        "_n": F.count("_amt").over(hist), "_mean": F.avg("_amt").over(hist),
        "_std": F.stddev_samp("_amt").over(hist),
    }).where(F.col("_own"))
    amt = F.col("_amt")
    limit = F.coalesce(amt > cap, F.lit(False))
    velocity = F.col("_recent") > 0
    anomaly = F.coalesce((F.col("_n") >= min_history) & (F.col("_std") > 0)
                         & ((amt - F.col("_mean")) / F.col("_std") > z), F.lit(False))
    return flagged.select("transaction_id", "card_id", "ts", "amount",
                          limit.alias("rule_limit"), velocity.alias("rule_velocity"),
                          anomaly.alias("rule_anomaly"), (limit | velocity | anomaly).alias("flagged"))


def busy_keys(rows: DataFrame, key: str, busy_rows: int) -> DataFrame:
    """The values of ``key`` that more than ``busy_rows`` rows have.

    Each task keeps a frequent-items summary of fixed size, so no row and no list
    of all keys is shuffled.  It can miss a key with less than a thousandth of all rows."""
    frequent = rows.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, 4096, 4096)").alias("_top"))
    return frequent.select(F.inline("_top")).where(F.col("count") > busy_rows).select(F.col("item").alias(key))


def _busy_hour_sums(events: DataFrame, key: str, values: list[str], busy_rows: int, counted: DataFrame) -> DataFrame:
    """For every hour (``_hour``) of the keys with more than ``busy_rows`` rows in
    ``counted``, the sums (``_pre_...``) of ``values`` over the key's earlier hours."""
    busy = busy_keys(counted, key, busy_rows)
    hours = (events.join(F.broadcast(busy), key).groupBy(key, F.floor(F.col("_t") / HOUR).alias("_hour"))
             .agg(*[F.sum(v).alias(v) for v in values]))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.select(key, "_hour", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_pre_{v}") for v in values])


def with_sums_before(rows: DataFrame, key: str, sums: dict[str, str], events: DataFrame | None = None,
                     busy_rows: int = BUSY_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` with running totals: for each item of ``sums``, a column of that
    name holds the sum of the given column over the rows of the same ``key`` with
    ``_t`` strictly before the row's own (null for a null key).

    A key is ordered in one task, a key with more than ``busy_rows`` rows in one
    task per hour; the totals of its earlier hours are few and are broadcast.  So
    each row is shuffled once.  ``events`` has the same keys, times and values as
    ``rows`` and is cheaper to compute again (default: ``rows``).  ``counted`` has
    each key at least as often and is cheaper still to count (default: ``events``)."""
    values = sorted(set(sums.values()))
    events = (rows if events is None else events).select(key, "_t", *values)
    before = _busy_hour_sums(events, key, values, busy_rows, events if counted is None else counted)
    joined = rows.withColumn("_hour", F.floor(F.col("_t") / HOUR)).join(F.broadcast(before), [key, "_hour"], "left")
    # Rows without a key have no totals; their own times spread them.
    part = F.when(F.col(key).isNull(), F.col("_t")).when(F.col(f"_pre_{values[0]}").isNotNull(), F.col("_hour"))
    earlier = Window.partitionBy(key, "_part").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    totals = {name: F.when(F.col(key).isNotNull(), F.coalesce(F.sum(v).over(earlier), F.lit(0)) + F.coalesce(F.col(f"_pre_{v}"), F.lit(0)))
              for name, v in sums.items()}
    return joined.withColumn("_part", part).select(*rows.columns, *[total.alias(name) for name, total in totals.items()])


def prefix_sums_before(events: DataFrame, queries: DataFrame, key: str, values: list[str], times: DataFrame | None = None,
                       busy_rows: int = BUSY_ROWS) -> DataFrame:
    """For each query row (``key``, ``_t`` and any other columns), the sums of
    event ``values`` over events of the same key with ``_t`` strictly before
    the query's ``_t``.  ``times`` has the same keys and times as ``queries`` and
    is cheaper to compute again (default: ``queries``)."""
    others = [c for c in queries.columns if c not in (key, "_t")]
    sums = events.select(key, "_t", *[F.col(v).alias(f"_v_{v}") for v in values])
    nothing = [F.lit(0).cast("long").alias(f"_v_{v}") for v in values]
    ev = sums.select("*", F.lit(False).alias("_q"), *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in others])
    qs = queries.select(key, "_t", *nothing, F.lit(True).alias("_q"), *others)
    again = sums.unionByName((queries if times is None else times).select(key, "_t", *nothing))
    summed = with_sums_before(ev.unionByName(qs), key, {v: f"_v_{v}" for v in values}, again, busy_rows)
    return summed.where(F.col("_q")).select(key, "_t", *others, *values)


def with_entity_risk(rows: DataFrame, prior_fraud: float = 0.1, prior_count: float = 10.0, busy_rows: int = BUSY_ROWS,
                     deliveries: DataFrame | None = None) -> DataFrame:
    """The ``rows`` that have a time, with the smoothed fraud rates of strictly
    earlier rows of the same merchant and customer: (f + 0.1) / (n + 10).

    ``deliveries``, from which ``rows`` were selected, tell which merchants and
    customers are busy without selecting the rows once more for that."""
    # The time goes through both shuffles once, as ``_t``.
    timed = (rows.where(F.col("ts").isNotNull()).withColumns({"_t": _t(), "_one": F.lit(1).cast("long"), "_fraud": is_fraud_flag().cast("long")})
             .drop("ts"))
    out = timed
    for key, name in (("merchant_id", "merchant_risk_score"), ("customer_id", "customer_risk_score")):
        sums = with_sums_before(out, key, {"_n": "_one", "_f": "_fraud"}, timed, busy_rows, deliveries)
        out = sums.withColumn(name, (F.col("_f") + prior_fraud) / (F.col("_n") + prior_count)).drop("_n", "_f")
    scores = ("merchant_risk_score", "customer_risk_score")
    return out.withColumn("ts", F.timestamp_micros("_t")).select(*rows.columns, *scores)


def entity_risk_scores(current: DataFrame, prior_fraud: float = 0.1, prior_count: float = 10.0, deliveries: DataFrame | None = None) -> DataFrame:
    """Smoothed fraud rates of strictly earlier transactions of the same
    merchant and customer: (f + 0.1) / (n + 10), 0.01 with no history."""
    rows = current.select("transaction_id", "ts", "merchant_id", "customer_id", "is_fraud")
    return with_entity_risk(rows, prior_fraud, prior_count, deliveries=deliveries).drop("is_fraud")


def _distinct_in_trailing(pairs: DataFrame, entity: str, span_us: int) -> DataFrame:
    """Per query pair: distinct non-NULL ``entity`` values on the same device
    with t in [t - span, t).

    Each entity counts once, through its earliest occurrence inside the
    window.  An occurrence at t whose previous occurrence (same device and
    entity) is at p is that earliest one exactly for query times q in
    (max(t, p + span), t + span]; so it adds +1 at the opening and -1 at the
    closing time, and the distinct count is a running sum of those events.
    """
    occ = (pairs.where(F.col(entity).isNotNull()).select("device_id", F.col(entity).alias("_e"), "_t")
           .distinct())
    prev = F.lag("_t").over(Window.partitionBy("device_id", "_e").orderBy("_t"))
    occ = occ.withColumn("_p", prev)
    start = F.when(F.col("_p").isNull(), F.col("_t")).otherwise(F.greatest(F.col("_t"), F.col("_p") + span_us))
    opens = occ.select("device_id", start.alias("_t"), F.lit(1).cast("long").alias("c"))
    closes = occ.select("device_id", (F.col("_t") + span_us).alias("_t"), F.lit(-1).cast("long").alias("c"))
    queries = pairs.select("device_id", "_t", "transaction_id")
    return prefix_sums_before(opens.unionByName(closes), queries, "device_id", ["c"])


def device_network_features(pairs: DataFrame, days: int = 30, min_transactions: int = 3) -> DataFrame:
    """Per (transaction, device) pair: how many other transactions, distinct
    cards and distinct customers used the same device in the previous
    ``days`` (t in [ts - days, ts)); card and customer counts are hidden
    (NULL) when the transaction count is below ``min_transactions``."""
    span = days * DAY
    p = pairs.where(F.col("device_id").isNotNull() & F.col("ts").isNotNull()).withColumn("_t", _t())
    counts = {}
    for name, entity in (("device_txn_count", "transaction_id"), ("device_card_count", "card_id"),
                         ("device_customer_count", "customer_id")):
        counts[name] = _distinct_in_trailing(p, entity, span).select(
            "transaction_id", "device_id", F.col("c").alias(name))
    base = p.select("transaction_id", "device_id", "ts")
    out = base
    for name, df in counts.items():
        out = out.join(df, ["transaction_id", "device_id"], "left")
    shown = F.col("device_txn_count") >= min_transactions
    return out.select("transaction_id", "device_id", "ts", "device_txn_count",
                      F.when(shown, F.col("device_card_count")).alias("device_card_count"),
                      F.when(shown, F.col("device_customer_count")).alias("device_customer_count"))
