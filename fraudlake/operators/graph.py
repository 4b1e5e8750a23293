"""Connected components of members linked through shared groups.

Minimum-label propagation over a bipartite graph, such as cards and the
devices they share: every member starts with its own id as label; each round a
group takes the smallest label of its members, every member the smallest label
of its groups, and then the label of that label (pointer jumping), so long
chains settle in few rounds.  Both steps are ``groupBy().agg(min)``, which
combines on the map side, so a group shared by a large share of the members is
reduced before the shuffle.  Labels are looked up for groups and members of any
size: keys with many rows are few, so their labels are broadcast, and only the
other keys' rows meet in a task by key.  Each round's labels are checkpointed to the shared
checkpoint folder, which keeps the plan short and lets a lost executor
recompute one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.session import shared_dir


HOT_PARTS = 1000  # a key with more than this part of the rows is hot, so there are fewer hot keys than this


def frequent(rows: DataFrame, key: str) -> DataFrame:
    """The keys, fewer than HOT_PARTS, that hold more than that part of ``rows``."""
    total = rows.agg(F.count(F.lit(1))).scalar()
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") * HOT_PARTS > total).select(key)


def look_up(rows: DataFrame, key: str, table: DataFrame, hot: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each ``key`` at most once;
    rows whose key it lacks go.  ``hot`` has the frequent keys of ``rows``."""
    few = F.broadcast(table.join(F.broadcast(hot), key, "left_semi"))
    many = rows.join(F.broadcast(hot), key, "left_anti").join(table, key)
    return rows.join(few, key).unionByName(many)


def component_labels(links: DataFrame, member: str, group: str, max_rounds: int | None = None) -> DataFrame:
    """``links`` has non-NULL columns ``member`` and ``group``.  Returns each
    member once with ``label``, the smallest member of its component.  Runs
    until no label changes; ``max_rounds`` only guards against a
    non-terminating input and raises when reached."""
    shared_dir(links.sparkSession)  # makes sure a checkpoint folder is set
    edges = links.select(F.col(member).alias("_member"), F.col(group).alias("_group")).distinct().checkpoint()
    hot_members, hot_groups = (frequent(edges, key).checkpoint() for key in ("_member", "_group"))
    labels = edges.select("_member").distinct().withColumn("label", F.col("_member")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        group_label = look_up(edges, "_member", labels, hot_members).groupBy("_group").agg(F.min("label").alias("offer"))
        offered = look_up(edges, "_group", group_label, hot_groups).select("_member", "offer")
        # Pointer jumping: a member is also offered the label of its label, which
        # roughly halves the remaining distance each round.
        hop = labels.select(F.col("_member").alias("label"), F.col("label").alias("offer")).where("offer < label")
        offered = offered.unionByName(look_up(labels, "label", hop, frequent(labels, "label")).select("_member", "offer"))
        updated = (labels.join(offered.groupBy("_member").agg(F.min("offer").alias("offer")), "_member")
                   .select("_member", F.least("label", "offer").alias("label"), (F.col("offer") < F.col("label")).alias("_changed"))
                   .checkpoint())
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.withColumnRenamed("_member", member)
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def card_device_components(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``links`` has ``card_id`` and ``device_id`` (non-NULL).  Returns one row
    per linked card: ``component_id`` (smallest card id of its component) and
    ``component_size``."""
    labels = component_labels(links, "card_id", "device_id", max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("card_id", F.col("label").alias("component_id"), "component_size")
