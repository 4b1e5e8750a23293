"""Text quality judged by a small convolutional network over bytes.

A text's bytes become vectors, and learned filters run over overlapping chunks
of them from its start to its end.  Each filter's greatest response anywhere in
the text enters one probability.  Beside its value, a byte's vector depends on
whether the bytes before it have just been repeated, which a filter over a short
chunk could not see.  The network is trained in numpy on a bounded sample of
labelled texts and then sent to the executors; it has a few thousand weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK, STEP = 8, 4           # bytes in a chunk, and from one chunk to the next
REPEAT = 6                   # so many bytes repeated
NEAR = range(3, 25)          # so far back
BEYOND = 512                 # the symbol past a text's end, after bytes and repeated bytes
VECTOR, FILTERS = 8, 24
BLOCK_BYTES = 1 << 20


@dataclass
class ByteNetwork:
    vectors: np.ndarray      # (symbols, VECTOR)
    filters: np.ndarray      # (CHUNK * VECTOR, FILTERS)
    offsets: np.ndarray      # of the filters
    weights: np.ndarray      # of the filters' greatest responses
    bias: np.ndarray         # a single number

    def logit(self, greatest: np.ndarray) -> np.ndarray:
        return np.tanh(greatest + self.offsets) @ self.weights + self.bias


def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, each filled up to whole chunks, and where each text starts."""
    sizes = np.array([len(t) for t in texts])
    filled = np.maximum(-(-sizes // CHUNK), 1) * CHUNK
    starts = np.cumsum(filled) - filled
    data = np.frombuffer(b"".join(t.ljust(n, b"\0") for t, n in zip(texts, filled.tolist())), dtype=np.uint8)
    code = np.zeros(len(data), dtype=np.uint64)
    for back in range(REPEAT):
        code[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    again = np.zeros(len(data), dtype=bool)
    for back in NEAR:
        again[back:] |= code[back:] == code[:-back]
    out = data + again.astype(np.int16) * 256
    for start, size, whole in zip(starts.tolist(), sizes.tolist(), filled.tolist()):
        out[start:start + REPEAT + NEAR.stop] &= 255  # the text before doesn't count
        out[start + size:start + whole] = BEYOND
    return out, starts


def responses(net: ByteNetwork, symbol: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Every filter's response to every chunk, a row per chunk: first of the
    chunks that begin at multiples of CHUNK, then of those STEP further on."""
    x = net.vectors[symbol]
    out = []
    for shift in range(0, CHUNK, STEP):
        whole = x if not shift else np.concatenate([x[shift:], np.zeros((shift, x.shape[1]), dtype=x.dtype)])
        value = whole.reshape(-1, net.filters.shape[0]) @ net.filters
        if shift:  # a text's last one would reach into the next text
            value[np.append(starts[1:], len(symbol)) // CHUNK - 1] = -1e9
        out.append(value)
    return out


def probability(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """The network's output for each whole text, an empty one included."""
    out, first = np.zeros(len(texts)), 0
    while first < len(texts):
        end, size = first, 0
        while end < len(texts) and (end == first or size < BLOCK_BYTES):
            size += len(texts[end])
            end += 1
        symbol, starts = symbols(texts[first:end])
        value = np.maximum(*responses(net, symbol, starts))
        out[first:end] = 1 / (1 + np.exp(-net.logit(np.maximum.reduceat(value, starts // CHUNK, axis=0))))
        first = end
    return out


def _gradients(net: ByteNetwork, texts: list[bytes], labels: np.ndarray) -> ByteNetwork:
    """Gradients of the mean loss; a filter learns from its greatest response to each text."""
    symbol, starts = symbols(texts)
    value = np.stack(responses(net, symbol, starts), axis=1).reshape(-1, FILTERS)
    ends = np.append(starts[1:], len(symbol)) // STEP
    place = np.stack([a + value[a:b].argmax(axis=0) for a, b in zip(starts // STEP, ends)])
    high = np.tanh(np.take_along_axis(value, place, axis=0) + net.offsets)
    wrong = (1 / (1 + np.exp(-(high @ net.weights + net.bias))) - labels) / len(texts)
    back = wrong[:, None] * net.weights * (1 - high ** 2)
    seen = symbol[(place * STEP)[:, :, None] + np.arange(CHUNK)]             # text, filter, byte
    chunk = net.vectors[seen].reshape(*place.shape, -1)
    vectors = np.zeros_like(net.vectors)
    np.add.at(vectors, seen, (back[:, :, None] * net.filters.T).reshape(*seen.shape, VECTOR))
    return ByteNetwork(vectors, np.einsum("tf,tfc->cf", back, chunk), back.sum(axis=0), wrong @ high, np.array([wrong.sum()]))


def fit(texts: list[bytes], labels: np.ndarray, passes: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Train on ``texts`` with ``labels`` (0 or 1) by Adam steps over small batches."""
    rng = np.random.default_rng(seed)

    def drawn(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    net = ByteNetwork(drawn(BEYOND + 1, VECTOR, scale=0.5), drawn(CHUNK * VECTOR, FILTERS, scale=0.1),
                      np.full(FILTERS, -1, dtype=np.float32), drawn(FILTERS, scale=0.3), np.zeros(1, dtype=np.float32))
    names = [f.name for f in fields(net)]
    mean, square, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            found, step = _gradients(net, [texts[k] for k in part], labels[part]), step + 1
            for n in names:
                g = getattr(found, n)
                mean[n] = 0.9 * mean[n] + 0.1 * g
                square[n] = 0.99 * square[n] + 0.01 * g * g
                move = rate * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-6)
                setattr(net, n, (getattr(net, n) - move).astype(np.float32))
    return net


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_bytes: int = 1 << 16) -> ByteNetwork | None:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``label`` 0 or 1) mark.

    The sample has at most about ``most_rows`` labels, half of them of each kind
    where there are enough, chosen by a hash of ``doc_id``; so few are sent to
    where the documents are.  Null texts and those over ``most_bytes`` bytes are
    left out.  Returns None when there is nothing to learn from."""
    labels = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "label")
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    scale = 1_000_000
    share = F.create_map(*[F.lit(x) for label, n in sorted(counts.items()) for x in (label, min(scale, most_rows * scale // (2 * n) + 1))])
    chosen = labels.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("quality")), F.lit(scale)) < share[F.col("label")])
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= most_bytes)
    sample = texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    if not len(sample):
        return None
    return fit([t.encode("utf-8", "replace") for t in sample["text"]], sample["label"].to_numpy(dtype=np.float32))


def score(docs: DataFrame, net: ByteNetwork | None, text: str = "text") -> Column:
    """The probability that each whole text of ``docs`` is good.  A null text
    counts as empty; without a network nothing is known and all have 0.5."""
    if net is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(probability(shared.value, [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in batch]))

    return judge(F.col(text))
