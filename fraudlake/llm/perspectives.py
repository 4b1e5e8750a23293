"""Dialogues rendered for training, once from each speaker's point of view.

For every participant the dialogue becomes an example in which this speaker is
the assistant and all others are users with their names.  Only the assistant's
words are to be learned, which the example's spans say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
UNNAMED = "unnamed"


def _name(role: Column) -> Column:
    """A speaker's name as it stands in a header: one word, never empty, and no
    two names alike but for white space."""
    plain = F.trim(role)
    for sign in "%_<|>":
        plain = F.replace(plain, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    plain = F.regexp_replace(plain, r"\s+", "_")
    return F.when(F.coalesce(F.length(plain), F.lit(0)) > 0, plain).otherwise(UNNAMED)


def rotate_perspectives(turns: DataFrame, system: str = "system", turns_per_example: int = 1024, context: int = 64) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) for every speaker.

    Returns ``conv_id``, ``part``, ``perspective``, ``text``, ``turns`` and
    ``spans``, the character ranges (``start`` from 0, ``length``) of the text
    that count for the loss: the speaker's words with their end marker.  Turns
    of the role ``system`` give instructions; they are shown as such and have no
    perspective of their own.

    Long dialogues go on in a new part at every multiple of
    ``turns_per_example`` in the turn number, so no group grows without bound.
    Each part begins with the dialogue's earlier system turns, every text once,
    and the turns of the last ``context`` numbers before it, which are shown but
    not learned again.  A speaker has an example in each part in which they speak.

    A turn without a number has no place in its dialogue: it is an example of its
    own (part -1) after the dialogue's system turns.  A turn without a ``conv_id``
    is a dialogue of its own.  Repeated rows with a number count once; different
    texts with one number are ordered by name and text.  Null names are
    ``unnamed``, null texts are empty, an empty table gives no rows.  Markers within
    a text are broken up by a blank, so a text can't end its own turn."""
    message = F.struct(F.col("turn").isNull().alias("last"), F.col("turn"), _name(F.col("role")).alias("name"),
                       F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"), F.lit(False).alias("again"))
    part = F.coalesce(F.floor(F.col("turn") / turns_per_example), F.lit(-1)).alias("part")
    said = turns.select("conv_id", part, message.alias("message"))
    known = said.where("conv_id IS NOT NULL AND message.turn IS NOT NULL")
    told = said.where((F.col("message.name") == system) & F.col("conv_id").isNotNull())
    told = told.groupBy("conv_id", "message.said").agg(F.min("message").alias("message")).select("conv_id", "message")
    later = known.where("part != 0").select("conv_id", "part").distinct()
    earlier = F.col("message.turn") < F.col("part") * turns_per_example
    carried = told.join(later, "conv_id").where(earlier).select("conv_id", "part", "message")
    shown = known.where((F.col("message.name") != system)
                        & (F.pmod("message.turn", F.lit(turns_per_example)) >= turns_per_example - min(context, turns_per_example)))
    shown = shown.select("conv_id", (F.col("part") + 1).alias("part"), F.col("message").withField("again", F.lit(True)).alias("message"))
    shown = shown.join(later, ["conv_id", "part"], "left_semi")
    dialogues = (known.unionByName(carried).unionByName(shown)
                 .groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("message")).alias("messages")))
    # Turns without a place are not grouped: nothing tells how many there are.
    loose = said.where("conv_id IS NOT NULL AND message.turn IS NULL")
    loose = loose.join(told.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("told")), "conv_id", "left")
    loose = loose.select("conv_id", "part", F.concat(F.coalesce("told", F.filter(F.array("message"), lambda _: F.lit(False))), F.array("message")).alias("messages"))
    alone = said.where("conv_id IS NULL").select("conv_id", "part", F.array("message").alias("messages"))
    dialogues = dialogues.unionByName(loose.where(F.element_at("messages", -1)["name"] != system)).unionByName(alone)
    speakers = F.array_distinct(F.transform(F.filter("messages", lambda m: ~m["again"]), lambda m: m["name"]))
    seen = dialogues.select("conv_id", "part", "messages", F.explode(F.array_remove(speakers, system)).alias("perspective"))

    def header(m: Column) -> Column:
        role = (F.when(m["name"] == F.col("perspective"), F.lit("assistant")).when(m["name"] == system, F.lit("system"))
                .otherwise(F.concat(F.lit("user name="), m["name"])))
        return F.concat(F.lit(OPEN), role, F.lit("\n"))

    pieces = F.transform("messages", lambda m: F.struct(
        header(m).alias("head"), F.concat(m["said"], F.lit(CLOSE)).alias("body"), ((m["name"] == F.col("perspective")) & ~m["again"]).alias("learn")))
    shown = seen.select("conv_id", "part", "perspective", pieces.alias("pieces"))
    none = F.expr("struct(0 AS at, CAST(array() AS array<struct<start: int, length: int>>) AS spans)")

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        span = F.struct(start.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct((start + F.length(p["body"]) + 1).alias("at"),
                        F.when(p["learn"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return shown.select(
        "conv_id", "part", "perspective",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n"), F.lit("\n")).alias("text"),
        F.size("pieces").alias("turns"), F.aggregate("pieces", none, add, lambda done: done["spans"]).alias("spans"))
