"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts of up to ``order`` bytes.  A byte's
probability comes from the longest context of the tree; a byte never seen
there is coded by an escape and the next shorter context, from which the bytes
already ruled out are excluded.  The statistics are frozen after training, so
the cost of every (context, byte) pair is a constant.  All trees are laid out
in one table over the union of their contexts, and a text's exact code length
in every language is a sum of table look-ups over its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
CHUNK_BYTES = 1 << 20


@dataclass
class ContextTrees:
    """Frozen trees: ``costs[state * symbols + symbol, language]`` is in bits."""

    languages: list[str]
    order: int
    symbol: np.ndarray        # byte -> symbol, 0 for bytes unseen in training
    symbols: int
    steps: list[np.ndarray]   # per depth: (shorter node, symbol) -> deeper node, -1 if absent
    offsets: list[int]        # first state of each depth
    costs: np.ndarray


def _framed(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased texts as one byte array, each after ``order`` blanks,
    with the start and end of every text."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    pad = b" " * order
    ends = np.cumsum([len(e) + order for e in encoded], dtype=np.int64)
    starts = ends - np.array([len(e) for e in encoded], dtype=np.int64)
    return np.frombuffer(pad + pad.join(encoded), dtype=np.uint8), starts, ends


def _grams(order: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data, starts, ends = _framed(list(texts), order)
                code = np.zeros(len(data), dtype=np.int64)
                for back in range(order, -1, -1):
                    code[order:] = (code[order:] << 8) | data[order - back:len(data) - back]
                coded = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(coded, starts, 1)
                np.add.at(coded, ends, -1)
                gram, n = np.unique(code[np.cumsum(coded[:-1]) > 0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})
    return count


def train(labelled: DataFrame, order: int = 3, documents_per_language: int = 3000, min_context: int = 12) -> ContextTrees | None:
    """Learn from ``labelled`` (``text``, ``lang``, ``key``).

    Rows with a null text or language are ignored.  At most about
    ``documents_per_language`` texts of each language are read, chosen by a
    hash of ``key``, and contexts met fewer than ``min_context`` times are cut
    from the trees.  Returns None when nothing can be learned."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    scale = 1_000_000
    share = F.create_map(*[x for lang, n in sorted(sizes.items())
                           for x in (F.lit(lang), F.lit(min(scale, -(-documents_per_language * scale // n))))])
    sample = rows.where(F.pmod(F.xxhash64(F.col("key"), F.lit("language")), F.lit(scale)) < share[F.col("lang")])
    grams = (sample.select("lang", "text").mapInPandas(_grams(order), "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return build_trees(grams, order, min_context) if len(grams) else None


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of every symbol per context: counted symbols share the
    context with one escape per distinct symbol, the others share the escape
    in proportion to the shorter context."""
    total = counts.sum(axis=1, keepdims=True)
    seen = counts > 0
    distinct = seen.sum(axis=1, keepdims=True)
    left = np.where(seen, 0, shorter).sum(axis=1, keepdims=True)
    escape = np.where(left > 0, distinct, 0)
    whole = np.maximum(total + escape, 1)
    blended = np.where(seen, counts / whole, shorter * escape / whole / np.where(left > 0, left, 1))
    return np.where(total > 0, blended, shorter)


def build_trees(grams: pd.DataFrame, order: int, min_context: int) -> ContextTrees:
    """Lay the counted byte strings of all languages out as one table."""
    languages = sorted(grams["lang"].unique())
    tongue = np.searchsorted(languages, grams["lang"].to_numpy(dtype=object).astype(str))
    gram, n = grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.int64)
    raw = np.stack([(gram >> (8 * k)) & 255 for k in range(order, -1, -1)], axis=1)
    known = np.unique(np.append(raw, ord(" ")))
    symbol = np.zeros(256, dtype=np.int64)
    symbol[known] = np.arange(1, len(known) + 1)
    symbols = len(known) + 1
    text = symbol[raw]
    steps, offsets, costs = [], [], []
    shorter_nodes = np.zeros(1, dtype=np.int64)
    shorter = np.full((len(languages), 1, symbols), 1 / symbols)
    for depth in range(order + 1):
        context = np.zeros(len(text), dtype=np.int64)
        for k in range(order - depth, order):
            context = context * symbols + text[:, k]
        nodes, inverse = np.unique(context, return_inverse=True)
        often = np.bincount(inverse, weights=n) >= (min_context if depth > 1 else 0)
        if depth == 1:  # every symbol is a node, so that each byte leads to one
            nodes, often = np.arange(symbols), np.ones(symbols, dtype=bool)
            inverse = context
        place = np.cumsum(often) - 1
        nodes = nodes[often]
        keep = often[inverse]
        parent = np.searchsorted(shorter_nodes, nodes % symbols ** max(depth - 1, 0))
        level = []
        for k in range(len(languages)):
            mine = keep & (tongue == k)
            counts = np.bincount(place[inverse[mine]] * symbols + text[mine, order], weights=n[mine],
                                 minlength=len(nodes) * symbols).reshape(len(nodes), symbols)
            level.append(_blend(counts, shorter[k][parent]))
        if depth > 0:
            step = np.full(len(shorter_nodes) * symbols, -1, dtype=np.int32)
            first = np.searchsorted(shorter_nodes, nodes // symbols)
            reached = (first < len(shorter_nodes))
            reached[reached] = shorter_nodes[first[reached]] == nodes[reached] // symbols
            step[(first * symbols + nodes % symbols)[reached]] = np.flatnonzero(reached)
            steps.append(step)
        offsets.append(sum(len(c) for c in costs))
        shorter, shorter_nodes = np.stack(level), nodes
        costs.append(-np.log2(np.maximum(shorter, 1e-12)).transpose(1, 2, 0).astype(np.float32))
    return ContextTrees(languages, order, symbol.astype(np.int32), symbols, steps, offsets,
                        np.concatenate(costs).reshape(-1, len(languages)))


def code_lengths(trees: ContextTrees, texts: list[str]) -> np.ndarray:
    """Bits needed for each whole text in each language."""
    out = np.zeros((len(texts), len(trees.languages)))
    at = 0
    while at < len(texts):
        size, end = 0, at
        while end < len(texts) and (end == at or size < CHUNK_BYTES):
            size += len(texts[end])
            end += 1
        data, starts, ends = _framed(texts[at:end], trees.order)
        coded = trees.symbol[data]
        node = coded.copy()       # depth 1: the byte itself
        state = node + trees.offsets[1]
        for depth in range(2, trees.order + 1):
            deeper = np.full(len(node), -1, dtype=np.int32)
            deeper[1:] = np.where(node[:-1] >= 0, trees.steps[depth - 1][node[:-1] * trees.symbols + coded[1:]], -1)
            node = deeper
            state = np.where(node >= 0, node + trees.offsets[depth], state)
        cost = trees.costs[state[:-1].astype(np.int64) * trees.symbols + coded[1:]]  # of bytes 1, 2, ...
        filled = np.flatnonzero(ends > starts)
        if len(filled):
            edges = np.stack([starts[filled] - 1, ends[filled] - 1], axis=1).ravel()
            edges = edges[:-1] if edges[-1] == len(cost) else edges
            for k in range(len(trees.languages)):
                out[at + filled, k] = np.add.reduceat(cost[:, k], edges, dtype=np.float64)[::2]
        at = end
    return out


def predict(trees: ContextTrees, texts: list[str | None]) -> pd.DataFrame:
    """``lang_pred`` and its ``score``: the share of the best language in the
    probabilities that all languages give to the whole text."""
    known = [i for i, t in enumerate(texts) if t is not None and LETTER.search(t)]
    lang = np.full(len(texts), UNKNOWN, dtype=object)
    score = np.zeros(len(texts))
    if known:
        bits = code_lengths(trees, [texts[i] for i in known])
        best = bits.argmin(axis=1)
        lang[known] = np.array(trees.languages, dtype=object)[best]
        score[known] = 1 / np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)).sum(axis=1)
    return pd.DataFrame({"lang_pred": lang, "score": score})


def identify(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> Column:
    """A column ``struct<lang_pred, score>`` for the texts of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when there are no trees."""
    if trees is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def tell(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield predict(shared.value, [t if isinstance(t, str) else None for t in batch])

    return tell.asNondeterministic()(F.col(text))
