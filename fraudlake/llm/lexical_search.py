"""Exact ranked search for items in documents, which are scored once per bag.

A document matters to a search only by how often it holds the items' terms and
by its length, which a small integer stands for.  Documents are restricted to
the items' vocabulary; those that agree in all counts and in that integer form a
class, found by a hash and verified by comparing the counts themselves.  Each
class is scored once, and the best ones are expanded into their documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudlake.session import run_dir

# Terms are runs of digits, ASCII letters and all characters beyond ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BLOCK_BYTES = 16 << 20        # of items' texts that are searched for together
NO_ID = (1 << 63) - 1         # documents without an id come last among equals
HIT = "item int, class long, score long, first_id long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in UTF-8, lower-cased in A-Z; null has none."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split() if isinstance(text, str) else []


def term_weight(n_docs: int, df: np.ndarray) -> np.ndarray:
    """Whole-number weight of terms that ``df`` of ``n_docs`` documents hold."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)


def term_scores(weight: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score: its weight times a share that
    grows with its count ``tf`` and falls with the length ``m`` (100: the mean)."""
    return weight * (1_000_000_000 * tf // (1000 * tf + 20 * m))


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n`` and ``bag`` of each document: term
    numbers in ascending order and their counts, as 32-bit integers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, out = [], []
            for text in batch["text"]:
                words = terms(text)
                counts = Counter(words)
                known = sorted([(vocabulary[w], counts[w]) for w in counts.keys() & vocabulary.keys()])
                sizes.append(len(words))
                out.append(np.array(known, dtype="<u4").T.tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "bag": out})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id string, n long, bag binary").withColumn("doc_id", F.col("doc_id").cast("long"))


def document_counts(stored: DataFrame, size: int) -> np.ndarray:
    """How many of the ``stored`` bags hold each of ``size`` terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            held = [np.frombuffer(b, dtype="<u4") for b in batch["bag"]]
            total += np.bincount(np.concatenate([h[:len(h) // 2] for h in held]), minlength=size) if held else 0
        at = np.flatnonzero(total)
        yield pd.DataFrame({"term": at, "df": total[at]})

    df = np.zeros(size, dtype=np.int64)
    rows = stored.select("bag").mapInPandas(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df[rows["term"]] = rows["df"]
    return df


def class_members(stored: DataFrame, m: F.Column, k: int) -> DataFrame:
    """The first ``k`` documents, by ascending id, of every class of equal
    ``bag`` and ``m``.  The first one also carries these two."""
    rows = stored.where(F.octet_length("bag") > 0).select("doc_id", m.alias("m"), "bag").withColumn("code", F.xxhash64("m", "bag"))
    same = Window.partitionBy("code", "m", "bag")
    placed = rows.withColumn("place", F.row_number().over(same.orderBy(F.asc_nulls_last("doc_id")))).where(F.col("place") <= k)
    named = placed.withColumn("row", F.monotonically_increasing_id()).withColumn("class", F.min("row").over(same))
    return named.select("class", "place", "doc_id", "m", F.when(F.col("place") == 1, F.col("bag")).alias("bag"))


def best_classes(score: np.ndarray, first_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest positive scores, ties to the smaller first id."""
    found = np.flatnonzero(score > 0)
    if len(found) > k:
        found = found[score[found] >= np.partition(score[found], len(found) - k)[len(found) - k]]
    return found[np.lexsort((first_id[found], -score[found]))[:k]]


def _search(items: list[np.ndarray], weight: np.ndarray, k: int):
    """Score classes for all items; a batch yields the ``k`` best of each item."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [np.frombuffer(b, dtype="<u4").reshape(2, -1) for b in batch["bag"]]
            if not held:
                continue
            term, tf = np.concatenate(held, axis=1).astype(np.int64)
            owner = np.repeat(np.arange(len(held)), [h.shape[1] for h in held])
            added = term_scores(weight[term], tf, batch["m"].to_numpy()[owner])
            order = np.argsort(term, kind="stable")
            owner, added = owner[order], added[order]
            first = np.searchsorted(term[order], np.arange(len(weight) + 1))
            ids, number = batch["first_id"].to_numpy(), batch["class"].to_numpy()
            found = []
            for item, wanted in enumerate(items):
                score = np.zeros(len(held), dtype=np.int64)
                for t in wanted:
                    score[owner[first[t]:first[t + 1]]] += added[first[t]:first[t + 1]]
                best = best_classes(score, ids, k)
                found.append(pd.DataFrame({"item": item, "class": number[best], "score": score[best], "first_id": ids[best]}))
            if found:
                yield pd.concat(found)

    return run


def _search_block(docs: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "item-search")
    wanted = [sorted(set(terms(t))) for t in items["text"]]
    vocabulary = {t: n for n, t in enumerate(sorted({t for each in wanted for t in each}))}
    bags(docs, vocabulary).write.option("compression", "zstd").parquet(f"{folder}/bags")
    stored = spark.read.parquet(f"{folder}/bags")
    n_docs, n_terms = stored.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L")
    class_members(stored, m, k).write.option("compression", "zstd").parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    weight = term_weight(n_docs, document_counts(stored, len(vocabulary)))
    classes = members.where("place = 1").select("class", "m", "bag", F.coalesce("doc_id", F.lit(NO_ID)).alias("first_id"))
    hits = classes.mapInPandas(_search([np.array([vocabulary[t] for t in each], dtype=np.int64) for each in wanted], weight, k), HIT)
    # A document is among the k best only if its class is, by score and first id.
    by_item = Window.partitionBy("item")
    hits = hits.withColumn("at", F.row_number().over(by_item.orderBy(F.desc("score"), "first_id", "class"))).where(F.col("at") <= k)
    names = spark.createDataFrame([(n, None if pd.isna(i) else int(i)) for n, i in enumerate(items["item_id"])], "item int, item_id long")
    rank = F.row_number().over(by_item.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "class", "place"))
    ranked = hits.join(members.select("class", "place", "doc_id"), "class").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) with the highest
    score above 0 for each of ``items`` (``item_id`` long, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    are ranked by ascending ``doc_id``, null last.  All documents count for the
    terms' weights and the mean length.  Repeated items are searched for once,
    different texts of one ``item_id`` each on their own; repeated documents are
    documents of their own.  Items without a known term have no rows.

    Items are searched for in blocks of about ``block_bytes`` of text, each in a
    pass of its own over the documents, so no task holds more of them."""
    items = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        part = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(block == number).toPandas()
        ranked = _search_block(docs, part, k)
        found = ranked if found is None else found.unionByName(ranked)
    return found
