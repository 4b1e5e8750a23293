"""Packing of documents into training windows by lexical retrieval.

Every document becomes its token ids and an end id.  Whole windows are cut
from long documents; the rest of each document is a piece that waits for
company.  The documents are ordered so that those with similar terms are close,
and cut into shards of bounded size.  A shard's BM25 inverted index over token
ids ranks the unused neighbours of a seed document, which fill the seed's window
greedily: of the next best, first those that fit as a whole, then one that is
cut to close the gap.  Documents without a common term come last.  Only the last
window of a shard can stay open.
"""

from __future__ import annotations

import base64
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.session import run_dir

# The published split pattern of the byte-level vocabulary, in its faster form
# without needless backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"    # its id follows those of the rank file
SCHEMA = "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
K1, B = 1.2, 0.75
NEIGHBOURS = 12          # looked at together for those that fit as a whole
WIDE = 16                # a term in more than this part of a shard has a matrix column
SEEDS = 128              # scored at once
SHARD_ROWS = 4096
SAMPLE = 2048            # documents, at least, from which the order of topics is learned
LEVELS = 6
FEATURES = 8191
SHARD_TOKENS = 1 << 22
SAMPLE_BYTES = 1 << 16   # longer texts don't shape the order
_LOADED: dict[str, tiktoken.Encoding] = {}


def token_ids(text: str | None, ranks: str) -> list[int]:
    """Ids of a text by the byte-level tokenizer of a rank file, which is
    loaded once per process.  A null text has none.  The mark for a text's end
    is a token of its own, wherever it stands."""
    if ranks not in _LOADED:
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _LOADED[ranks] = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
    return _LOADED[ranks].encode(text, allowed_special="all") if isinstance(text, str) else []


class Bm25Shard:
    """Inverted index over the token ids of one shard's documents."""

    def __init__(self, documents: list[np.ndarray]):
        self.n = len(documents)
        counted = [np.unique(ids, return_counts=True) for ids in documents]
        lengths = np.array([len(ids) for ids in documents], dtype=np.float32)
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        term = np.concatenate([t for t, _ in counted])
        doc = np.repeat(np.arange(self.n), [len(t) for t, _ in counted])
        tf = np.concatenate([c for _, c in counted]).astype(np.float32)
        df = np.bincount(term)
        idf = np.log(1 + (self.n - df + 0.5) / (df + 0.5)).astype(np.float32)
        weight = idf[term] * (tf * (K1 + 1) / (tf + norm[doc]))
        # Terms of many documents are columns of a matrix, the others have lists.
        wide = np.flatnonzero(df > max(self.n // WIDE, 1))
        column = np.full(len(df), -1)
        column[wide] = np.arange(len(wide))
        self.matrix = np.zeros((self.n, len(wide)), dtype=np.float32)
        at = column[term] >= 0
        self.matrix[doc[at], column[term[at]]] = weight[at]
        at = ~at & (df[term] > 1)  # else no other document has the term
        self.terms = np.split(term[at], np.searchsorted(doc[at], np.arange(1, self.n)))
        order = np.argsort(term[at], kind="stable")
        self.doc, self.weight = doc[at][order], weight[at][order]
        self.first = np.searchsorted(term[at][order], np.arange(len(df) + 1))

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """BM25 of every document for all terms of each seed."""
        out = (self.matrix[seeds] > 0).astype(np.float32) @ self.matrix.T
        for row, seed in zip(out, seeds):
            if len(terms := self.terms[seed]):
                lists = [slice(self.first[t], self.first[t + 1]) for t in terms]
                row += np.bincount(np.concatenate([self.doc[x] for x in lists]), np.concatenate([self.weight[x] for x in lists]), self.n)
        return out


def pack_shard(documents: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every id
    of ``documents`` once.  All sequences but the last are full."""
    pieces, sequence = [], 0
    size = np.array([len(d) for d in documents])
    done = np.zeros(len(documents), dtype=np.int64)
    for k in np.flatnonzero(size >= window):
        for start in range(0, size[k] - window + 1, window):
            pieces.append((k, start, window, sequence, 0))
            sequence += 1
        done[k] = size[k] // window * window
    left = size - done
    index = Bm25Shard(documents)
    seeds = np.argsort(-left, kind="stable")
    spare = iter(seeds)
    cut: list[int] = []  # documents whose piece was cut and still has ids left

    def take(k: int, length: int, offset: int) -> int:
        pieces.append((k, done[k], length, sequence, offset))
        done[k] += length
        left[k] -= length
        if left[k]:
            cut.append(k)
        return offset + length

    def any_unused() -> int | None:
        while cut and not left[cut[-1]]:
            cut.pop()
        return cut[-1] if cut else next((k for k in spare if left[k]), None)

    scored: dict[int, np.ndarray] = {}
    for turn, seed in enumerate(seeds):
        while left[seed]:
            filled = take(seed, min(left[seed], window), 0)
            if filled < window and seed not in scored:
                ahead = seeds[turn:turn + 4 * SEEDS]
                ahead = np.append(seed, ahead[(left[ahead] > 0) & (ahead != seed)][:SEEDS - 1])
                scored = dict(zip(ahead.tolist(), index.scores(ahead)))
            while filled < window:
                score = np.where(left > 0, scored[seed], 0)
                near = np.argpartition(-score, NEIGHBOURS)[:NEIGHBOURS] if len(score) > NEIGHBOURS else np.arange(len(score))
                near = [k for k in near[np.lexsort((near, -score[near]))] if score[k] > 0]
                for k in near:
                    if left[k] <= window - filled:
                        filled = take(k, left[k], filled)
                near = [k for k in near if left[k]] or ([] if near else [any_unused()])
                if near == [None]:
                    break
                if near and filled < window:
                    filled = take(near[0], min(left[near[0]], window - filled), filled)
            sequence += 1
    return pieces


def _damped(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Damped counts of hashed token ids as (document, feature, value) of all that aren't zero."""
    counted = [np.unique(ids % FEATURES, return_counts=True) for ids in documents]
    row = np.repeat(np.arange(len(documents), dtype=np.int32), [len(feature) for feature, _ in counted])
    feature = np.concatenate([feature for feature, _ in counted]).astype(np.int32)
    return row, feature, np.log1p(np.concatenate([count for _, count in counted]), dtype=np.float32)


class TopicTree:
    """An order of documents in which similar ones are close.

    Each node halves its part of a sample along the direction in which it
    varies most; the last level's direction orders the documents of a leaf."""

    def __init__(self, sample: list[np.ndarray]):
        row, feature, value = _damped(sample)
        self.idf = np.log((len(sample) + 1) / (np.bincount(feature, minlength=FEATURES) + 1)).astype(np.float32)
        value = self._scaled(row, feature, value, len(sample))
        self.direction = np.zeros((2 ** (LEVELS + 1) - 1, FEATURES), dtype=np.float32)
        self.middle = np.zeros(len(self.direction), dtype=np.float32)
        parts = {0: (row, feature, value, len(sample))}
        for node in range(len(self.direction)):
            row, feature, value, rows = parts.pop(node)
            if rows > 1:
                self.direction[node] = self._widest(row, feature, value, rows)
            at = np.bincount(row, value * self.direction[node][feature], rows)
            self.middle[node] = np.median(at) if rows else 0
            for child, side in enumerate((at <= self.middle[node], at > self.middle[node]), start=2 * node + 1):
                inside, number = side[row], (np.cumsum(side) - 1).astype(np.int32)
                parts[child] = number[row[inside]], feature[inside], value[inside], int(side.sum())

    @staticmethod
    def _widest(row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """The direction in which the vectors differ most from their mean, by power iteration."""
        mean = np.bincount(feature, value, FEATURES) / rows
        first = row == np.argmin(np.bincount(row, value * mean[feature], rows))  # the farthest from the mean
        along = np.bincount(feature[first], value[first], FEATURES) - mean
        for _ in range(12):
            at = np.bincount(row, value * along[feature], rows) - mean @ along
            along = np.bincount(feature, value * at[row], FEATURES) - mean * at.sum()
            along /= max(float(np.linalg.norm(along)), 1e-12)
        return along

    def _scaled(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """The values weighted, and each document's vector brought to length 1."""
        value = value * self.idf[feature]
        return value / np.maximum(np.sqrt(np.bincount(row, value * value, rows)), 1e-12).astype(np.float32)[row]

    def places(self, documents: list[np.ndarray]) -> np.ndarray:
        """The leaf of each document, with its place there as the fraction."""
        out = []
        for first in range(0, len(documents), 256):
            part = documents[first:first + 256]
            row, feature, value = _damped(part)
            vectors = np.zeros((len(part), FEATURES), dtype=np.float32)
            vectors[row, feature] = self._scaled(row, feature, value, len(part))
            at = vectors @ self.direction.T
            row, node = np.arange(len(at)), np.zeros(len(at), dtype=np.int64)
            for _ in range(LEVELS):
                node = 2 * node + 1 + (at[row, node] > self.middle[node])
            out.append(node + np.clip(at[row, node], -0.999, 0.999) / 2)
        return np.concatenate(out).astype(float) if out else np.zeros(0)


def pack(docs: DataFrame, ranks: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at
    most ``window`` token ids.

    ``ranks`` is the rank file of a byte-level tokenizer that every executor
    can open.  A null or empty text is its end id alone.  Each returned piece
    names its document, its place there and in its sequence, and holds its ids
    as little-endian unsigned 32-bit integers; repeated rows are packed once
    each.  Sequence ids are unique but not gapless."""
    spark, folder, rows = docs.sparkSession, run_dir(docs.sparkSession, "packing-ids"), docs.count()
    salt = F.xxhash64("doc_id", "text")
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_BYTES
    sample = (docs.where(short & (F.pmod(salt, F.lit(max(1, rows // SAMPLE))) == 0)).select(salt.alias("salt"), "text")
              .orderBy("salt").limit(2 * SAMPLE))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The sample is bounded, so a single task learns from it, away from the driver."""
        ids = [np.array([*token_ids(t, ranks), end_id]) for batch in batches for t in batch["text"]]
        yield pd.DataFrame({"tree": [pickle.dumps(TopicTree(ids))] if ids else []})

    learnt = sample.mapInPandas(learn, "tree binary").first()
    tree = spark.sparkContext.broadcast(pickle.loads(learnt["tree"]) if learnt else None)

    @F.pandas_udf("ids binary, place double")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        ids = [np.array([*token_ids(t, ranks), end_id], dtype="<u4") for t in texts]
        place = tree.value.places(ids) if tree.value else 0.0
        return pd.DataFrame({"ids": [x.tobytes() for x in ids], "place": place})

    (docs.select("doc_id", salt.alias("salt"), encoded("text").alias("told")).select("doc_id", "salt", "told.ids", "told.place")
     .write.option("compression", "zstd").parquet(folder))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of about SHARD_ROWS rows or SHARD_TOKENS ids, however the batches are cut."""
        held, filled = [], 0.0
        for batch in batches:
            share = np.maximum(1 / SHARD_ROWS, batch["ids"].str.len().to_numpy(dtype=np.int64) / (4 * SHARD_TOKENS))
            whole = np.floor(filled + np.cumsum(share)).astype(np.int64)
            for number in np.unique(whole):
                if number and held:
                    yield pd.concat(held, ignore_index=True)
                    held = []
                held.append(batch[whole == number])
            filled = (filled + share.sum()) % 1
        if held:
            yield pd.concat(held, ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 36
        for shard in shards(batches):
            ids = [np.frombuffer(x, dtype="<u4") for x in shard["ids"]]
            out = pd.DataFrame(pack_shard(ids, window), columns=["doc", "start", "length", "sequence_id", "offset"])
            out["doc_id"] = shard["doc_id"].to_numpy(dtype=object)[out["doc"]]
            out["doc_tokens"] = np.array([len(x) for x in ids])[out["doc"]]
            out["sequence_id"] += number
            number = int(out["sequence_id"].max()) + 1
            for at in range(0, len(out), 4096):
                part = out.iloc[at:at + 4096].copy()
                part["ids"] = [ids[d][s:s + n].tobytes() for d, s, n in zip(part["doc"], part["start"], part["length"])]
                yield part[["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

    # The salt spreads documents of one place, such as copies, over partitions.
    placed = spark.read.parquet(folder).repartitionByRange(rows // SHARD_ROWS + 1, "place", "salt").sortWithinPartitions("place", "salt")
    packed = placed.select(F.col("doc_id").cast("string").alias("doc_id"), "ids").mapInPandas(run, SCHEMA)  # as text, ids stay exact in pandas
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
