"""Cross-entropy difference of documents between a target and a background corpus.

Two bigram models over the same token vocabulary are counted in one pass over
all documents: one from those marked as target, one from all.  The background
counts are scaled to the target's token total, so that both models are smoothed
alike.  A document's score is its mean loss per token under the target model
minus that under the background model: the lower, the more it is like the
target.  A document's own tokens are taken out of both models before it is
scored, so one that belongs to the target gains nothing by that.

The count of every token pair is exact and stands in a table that grows with
the corpus.  Most tokens belong to few pairs, so the counts of the most
frequent ones are sent to the executors; the other pairs of each document are
joined to the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.packing import token_ids
from fraudlake.session import run_dir

WORDS = 1 << 16          # room for the vocabulary; the last id marks a text's start
START = WORDS - 1
PRIOR = 50.0             # weight of the shorter context
STEPS = 1 << 24          # losses are multiples of 1/STEPS, so that sums don't depend on their order
COMMON_PAIRS = 1 << 21   # pairs whose counts every executor holds
CHUNK_TOKENS = 1 << 20
COUNTED_TOKENS = 1 << 23


def with_ids(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with their token ids (``ids``, little-endian unsigned 16-bit)
    in place of ``text``; as they are if they have ids already."""
    if "ids" in docs.columns:
        return docs

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(token_ids(t, ranks), dtype="<u2").tobytes() for t in texts], dtype=object)

    return docs.withColumn("ids", ids("text")).drop("text")


def _chunks(column: pd.Series, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, lengths and token pairs (previous token, token) of runs of whole texts."""
    lengths = np.array([len(x) // 2 for x in column], dtype=np.int64)
    first = 0
    while first < len(lengths):
        size = np.cumsum(lengths[first:])
        end = first + max(1, int(np.searchsorted(size, most, side="right")))
        part = lengths[first:end]
        token = np.frombuffer(b"".join(column.iloc[first:end]), dtype="<u2").astype(np.uint32)
        before = np.append(np.uint32(START), token[:-1])[:len(token)]
        before[(np.cumsum(part) - part)[part > 0]] = START
        yield first, part, before * np.uint32(WORDS) + token
        first = end


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs with their counts in all texts and in the target, summed over many texts at a time."""
    held: list[list[np.ndarray]] = [[], []]

    def counted() -> pd.DataFrame:
        pair, n = np.unique(np.concatenate(held[0]), return_counts=True)
        marked, n_marked = np.unique(np.concatenate(held[1]), return_counts=True)
        n_target = np.zeros(len(pair), dtype=np.int64)
        n_target[np.searchsorted(pair, marked)] = n_marked
        return pd.DataFrame({"pair": pair.astype(np.int64), "n": n, "n_target": n_target})

    for batch in batches:
        target = batch["in_target"].to_numpy(dtype=bool)
        for first, lengths, pair in _chunks(batch["ids"], CHUNK_TOKENS):
            held[0].append(pair)
            held[1].append(pair[np.repeat(target[first:first + len(lengths)], lengths)])
            if sum(map(len, held[0])) >= COUNTED_TOKENS:
                yield counted()
                held = [[], []]
    if held[0]:
        yield counted()


@dataclass
class Smoothing:
    """What both models (target, background) know of single tokens, as arrays
    with a row for each."""

    scale: np.ndarray    # of all counts, so that both models have the same total
    total: np.ndarray
    token: np.ndarray    # how often each token occurs
    context: np.ndarray  # how often it stands before another

    def losses(self, pair: np.ndarray, n_target: np.ndarray, n: np.ndarray, own: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """Nats per token: the pair's share in its context, smoothed by the token's own share.

        ``own`` says how often the text itself has the pair, the context, the
        token, and any token; the target has these only if the text is ``marked``."""
        pairs, context, token, total = own[:, None] * np.stack([marked, np.ones_like(marked)])
        scale = self.scale[:, None]
        alone = ((self.token[:, pair % WORDS] - token) * scale + 1 / WORDS) / ((self.total[:, None] - total) * scale + 1)
        counts = (np.stack([n_target, n]) - pairs) * scale
        share = (counts + PRIOR * alone) / ((self.context[:, pair // WORDS] - context) * scale + PRIOR)
        return np.round(-np.log(share) * STEPS) / STEPS


@dataclass
class BigramModels:
    """Both models: the exact counts of the less frequent pairs (``pair``,
    ``n``, ``n_target``), and those of the frequent ones, sorted by pair."""

    rare: DataFrame
    smoothing: Smoothing
    common: np.ndarray
    common_counts: np.ndarray  # in the target and in all texts


def train(docs: DataFrame, ranks: str) -> BigramModels | None:
    """Target and background model of ``docs`` (``text`` or ``ids``,
    ``in_target``), over every row.  None if the target has no token."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "bigrams")
    (with_ids(docs, ranks).select("ids", F.coalesce("in_target", F.lit(False)).alias("in_target"))
     .mapInPandas(_count, "pair long, n long, n_target long")
     .groupBy("pair").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).write.parquet(folder))
    counts = spark.read.parquet(folder)

    def single(token: Column) -> np.ndarray:
        rows = counts.groupBy(token.cast("int").alias("token")).agg(F.sum("n_target").alias("n_target"), F.sum("n").alias("n")).toPandas()
        out = np.zeros((2, WORDS))
        out[:, rows["token"]] = rows["n_target"], rows["n"]
        return out

    token = single(F.col("pair") % WORDS)
    total = token.sum(axis=1)
    if not total[0]:
        return None
    smoothing = Smoothing(total[0] / total, total, token, single(F.shiftright("pair", 16)))
    # Whole levels of frequency, from the top, as long as there is room.
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    room = levels["level"][levels["count"].cumsum() <= COMMON_PAIRS]
    least = int(room.min()) if len(room) else int(levels["level"].max()) + 1
    common = counts.where(level >= least).toPandas().sort_values("pair")
    return BigramModels(counts.where(level < least), smoothing, common["pair"].to_numpy(dtype=np.int64).astype(np.uint32),
                        np.stack([common["n_target"], common["n"]]).astype(np.int64))


def _summed_by(group: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each entry the sum of ``times`` over its ``group``."""
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)[:len(group)])
    out = np.empty(len(group), dtype=np.int64)
    out[order] = np.repeat(np.add.reduceat(times[order], first), np.diff(np.append(first, len(group)))) if len(group) else 0
    return out


def cross_entropy_difference(docs: DataFrame, models: BigramModels | None, ranks: str) -> DataFrame:
    """``doc_id``, ``tokens``, ``target_loss``, ``background_loss`` and
    ``difference`` (nats per token) for every row of ``docs`` (``doc_id``,
    ``text`` or ``ids``).

    A text is taken to be part of what the background model has counted, and
    of the target where its column ``in_target`` says so; without this column
    it is new to both models.  Texts without a token, and all texts when there
    are no models, have null losses."""
    ids = with_ids(docs, ranks)
    if models is None:
        none = F.lit(None).cast("double")
        return ids.select("doc_id", (F.octet_length("ids") / 2).cast("long").alias("tokens"), none.alias("target_loss"),
                          none.alias("background_loss"), none.alias("difference"))
    context, counted = docs.sparkSession.sparkContext, "in_target" in docs.columns
    known, shared = context.broadcast((models.common, models.common_counts)), context.broadcast(models.smoothing)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per text with the sums over its frequent pairs, and one for each other pair.

        The former have a negative number as their pair, which none is joined to."""
        common, counts = known.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            target = batch["in_target"].to_numpy(dtype=bool)
            for first, lengths, pair in _chunks(batch["ids"], CHUNK_TOKENS):
                rows, marked = row + np.arange(len(lengths)), target[first:first + len(lengths)]
                row += len(lengths)
                owner = np.repeat(np.arange(len(lengths), dtype=np.int64), lengths)
                code, times = np.unique(owner << 32 | pair, return_counts=True)
                owner, pair = code >> 32, code & 0xFFFFFFFF
                own = np.stack([times, _summed_by(code >> 16, times), _summed_by(owner << 16 | pair % WORDS, times), lengths[owner]]) * counted
                at = np.searchsorted(common, pair)
                at[at == len(common)] = 0
                met = common[at] == pair if len(common) else np.zeros(len(pair), dtype=bool)
                found = shared.value.losses(pair[met], *counts[:, at[met]], own[:, met], marked[owner[met]]) * times[met]
                sums = [np.bincount(owner[met], weights=x, minlength=len(lengths)) for x in found]
                yield pd.DataFrame({"row": rows, "pair": -1 - rows, "times": np.bincount(owner[met], times[met], len(lengths)).astype(np.int64),
                                    "doc_id": batch["doc_id"].iloc[first:first + len(lengths)].to_numpy(dtype=object),
                                    "target_loss": sums[0], "background_loss": sums[1], "own": None, "marked": False})
                if not met.all():
                    yield pd.DataFrame({"row": rows[owner[~met]], "pair": pair[~met], "times": times[~met], "doc_id": None, "target_loss": 0.0,
                                        "background_loss": 0.0, "own": [x.tobytes() for x in own[:, ~met].T.astype("<u4")], "marked": marked[owner[~met]]})

    def add_others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            other = np.flatnonzero(batch["pair"] >= 0)
            part = batch.iloc[other]
            own = np.frombuffer(b"".join(part["own"]), dtype="<u4").reshape(-1, 4).T.astype(np.int64)
            found = shared.value.losses(part["pair"].to_numpy(), part["n_target"].to_numpy(), part["n"].to_numpy(), own,
                                        part["marked"].to_numpy(dtype=bool)) * part["times"].to_numpy()
            for name, values in zip(("target_loss", "background_loss"), found):
                sums = batch[name].to_numpy(copy=True)
                sums[other] = values
                batch[name] = sums
            yield batch[["row", "times", "doc_id", "target_loss", "background_loss"]]

    columns = "times long, doc_id string, target_loss double, background_loss double"
    named = ids.select(F.col("doc_id").cast("string").alias("doc_id"), "ids",  # as text, ids stay exact in pandas
                       F.coalesce("in_target", F.lit(False)).alias("in_target") if counted else F.lit(False).alias("in_target"))
    sums = (named.mapInPandas(look_up, f"row long, pair long, {columns}, own binary, marked boolean").join(models.rare, "pair", "left").fillna(0, ["n", "n_target"])
            .mapInPandas(add_others, f"row long, {columns}")
            .groupBy("row").agg(F.max("doc_id").cast("long").alias("doc_id"), F.sum("times").alias("tokens"),
                                *[F.sum(c).alias(c) for c in ("target_loss", "background_loss")]))
    mean = [F.when(F.col("tokens") > 0, F.col(c) / F.col("tokens")).alias(c) for c in ("target_loss", "background_loss")]
    return sums.select("doc_id", "tokens", *mean).withColumn("difference", F.col("target_loss") - F.col("background_loss"))
