"""Exact top-k search by inner product over an impact-ordered index.

The index deals integer vectors out to shards.  In a shard every component is a
posting (dimension, vector, value), and postings are kept in segments of equal
quantised impact, that is, of about equal size of their values.  A search adds
up the segments from the highest impact down for all queries at once.  After
each segment the part of a vector not yet processed can change a score by at
most the product of two norms; once that proves which few vectors can still be
among the best, they are scored exactly and the rest of the postings is
skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEVELS = 6
SHARD_ROWS = 8192
QUERY_ROWS = 4096
QUERY_STEP = 256       # queries processed together within a task
FEW = 0.02             # share of a shard that is cheap to score exactly
INDEX = ("shard int, size int, ids binary, vectors binary, level_ends array<int>, dimensions binary, slots binary, "
         "impacts binary, left_norms binary, norms binary")


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard and vector length for ``vectors`` (``vec_id`` long,
    ``vector`` array of integers, without nulls)."""
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        dense = np.stack(rows["vector"]).astype(np.int64)
        size = np.abs(dense.astype(np.float64))
        level = (size / (size.max(initial=0) + 1) * LEVELS).astype(np.int8)
        slot, dimension = np.nonzero(dense)
        order = np.argsort(-level[slot, dimension], kind="stable")
        slot, dimension = slot[order], dimension[order]
        ends = [int((level[slot, dimension] >= k).sum()) for k in range(LEVELS - 1, -1, -1)]
        squares = dense.astype(np.float64) ** 2
        left = [np.sqrt(np.where(level < k, squares, 0).sum(axis=1)) for k in range(LEVELS - 1, -1, -1)]
        return pd.DataFrame([{
            "shard": rows["shard"].iloc[0], "size": dense.shape[1], "ids": rows["vec_id"].to_numpy(np.int64).tobytes(),
            "vectors": dense.tobytes(), "level_ends": ends, "dimensions": dimension.astype(np.int32).tobytes(),
            "slots": slot.astype(np.int32).tobytes(), "impacts": dense[slot, dimension].tobytes(), "left_norms": np.stack(left).tobytes(),
            "norms": np.sqrt(squares.sum(axis=1)).tobytes()}])

    dealt = vectors.where(F.size("vector") > 0).select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("size"), "vec_id", "vector")
    return dealt.groupBy("shard", "size").applyInPandas(build, INDEX)


def search_shard(queries: np.ndarray, query_ids: np.ndarray, shard: pd.Series, k: int) -> tuple[np.ndarray, ...]:
    """Query row, vector id and score of all vectors that are among the ``k``
    best of a shard for a query, ties at the end included."""
    ids = np.frombuffer(shard["ids"], dtype=np.int64)
    dense = np.frombuffer(shard["vectors"], dtype=np.int64).reshape(len(ids), -1)
    dimension, slot = (np.frombuffer(shard[c], dtype=np.int32) for c in ("dimensions", "slots"))
    impact = np.frombuffer(shard["impacts"], dtype=np.int64)
    # Sums of doubles may be off by a tiny share of the vectors' norms.
    left = np.frombuffer(shard["left_norms"]).reshape(LEVELS, -1) + 1e-12 * np.frombuffer(shard["norms"])
    q = queries.astype(np.float64)
    norm = np.sqrt((q ** 2).sum(axis=1))[:, None]
    own = query_ids[:, None] == ids
    score, begin = np.zeros((len(q), len(ids))), 0
    for level, end in enumerate(shard["level_ends"]):
        segment = np.zeros((dense.shape[1], len(ids)))
        segment[dimension[begin:end], slot[begin:end]] = impact[begin:end]
        score += q @ segment
        begin = end
        slack = norm * left[level] * (1 + 1e-9)
        sure = np.where(own, -np.inf, score - slack)
        bar = np.partition(sure, len(ids) - k, axis=1)[:, len(ids) - k, None] if len(ids) > k else -np.inf
        possible = (score + slack >= bar) & ~own
        if level == LEVELS - 1 or possible.mean() <= FEW:
            break
    row, column = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[row[a:a + 65536]], dense[column[a:a + 65536]])
                            for a in range(0, len(row), 65536)] or [np.zeros(0, dtype=np.int64)])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], ids[column][place < k], exact[place < k]


def top_k(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` indexed vectors with the highest inner product for every row
    of ``queries`` (``vec_id``, ``vector``), without the query's own id.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``, a 64-bit integer.  A query meets only vectors of its
    own length and has fewer rows where there are fewer.  Repeated queries count
    once, different vectors of one ``vec_id`` each for themselves.  Queries are
    dealt out in blocks, and each task meets one block with one shard."""
    queries = queries.select("vec_id", "vector").distinct()
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    shards = index.select("shard").distinct()
    code = F.xxhash64("vec_id", "vector").alias("query")
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block")
    here = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    last = shards.agg(F.max("shard")).first()[0]
    asked = queries.select(block, F.size("vector").alias("size"), code, "vec_id", "vector",
                           F.explode(F.sequence(F.lit(0), F.lit(last or 0))).alias("shard"))

    def search(shard: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(rows):
            vectors, names, code = np.stack(rows["vector"]).astype(np.int64), rows["vec_id"].to_numpy(np.int64), rows["query"].to_numpy()
            for at in range(0, len(rows), QUERY_STEP):
                row, vec, score = search_shard(vectors[at:at + QUERY_STEP], names[at:at + QUERY_STEP], shard.iloc[0], k)
                found.append(pd.DataFrame({"query": code[at + row], "query_id": names[at + row], "vec_id": vec, "score": score}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query", "query_id", "vec_id", "score"])

    near = (here.groupBy("shard", "block", "size").cogroup(asked.groupBy("shard", "block", "size"))
            .applyInPandas(search, "query long, query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
