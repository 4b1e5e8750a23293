"""N-best segmentation of text into the pieces of a SentencePiece model.

A unit of text is a lattice: every substring that is a piece is an edge.  A
forward Viterbi pass gives each position the best score from the start.  These
scores are exact, so a backward A-star search from the end that uses them as
its heuristic finds the segmentations in order of score without a detour.  No
piece spans the start of a word or the change between letters and other
characters, so what lies between is a unit: its alternatives are found once per
process, and those of the whole text follow from the units whose second choice
costs least.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from math import inf
from operator import itemgetter

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"         # stands for a blank in pieces
STEPS = 1 << 20       # scores are multiples of 1/STEPS, so that sums are exact and ties are ties
MOST_UNITS = 400_000
LONG_UNIT = 64
OUT_BYTES = 8 << 20


class PieceModel(dict):
    """Pieces with log-probabilities.

    As a dictionary it holds the units met first: the best segmentation's score
    and ids (unsigned 32-bit), and what the second choice costs.
    Long units and those beyond ``MOST_UNITS`` are segmented anew each time."""

    def __init__(self, path: str, n: int):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():
            # A merge model stores ranks: take them as places in a Zipf distribution.
            rank = np.minimum(-scores, len(scores)) + 10
            scores = -np.log(rank) - np.log((1 / rank).sum())
        scores = np.round(scores * STEPS) / STEPS
        self.n = n
        self.pieces = {model.id_to_piece(i).replace(SPACE, " "): (float(s), i) for i, s in zip(ids, scores)}
        # A level per character: what may follow, and score and id of the piece that ends there.
        self.tree: dict[str, tuple] = {}
        for piece, (score, i) in sorted(self.pieces.items()):
            level = self.tree
            for c in piece[:-1]:
                level = level.setdefault(c, ({}, None, b""))[0]
            level[piece[-1]] = {}, score, i.to_bytes(4, "little")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_score = float(scores.min()) - 2
        texts = [b""] * model.vocab_size()
        for piece, (_, i) in self.pieces.items():
            texts[i] = piece.encode()
        for b, i in enumerate(self.bytes):
            texts[i] = bytes([b])
        self.sizes = np.array([len(t) for t in texts])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(texts), dtype=np.uint8)
        if not all(map(UNIT.fullmatch, self.pieces)):
            raise ValueError("a piece spans several units; they can't be told apart")

    def segmentations(self, unit: str) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of ``unit``: score and ids (unsigned 32-bit)."""
        size, tree = len(unit), self.tree
        best = [0.0] + [-inf] * size
        edges: list[list] = [[] for _ in best]     # by their end: best score through the edge, start, ids
        for i in range(size):
            here, level = best[i], tree
            if unit[i] not in tree or tree[unit[i]][1] is None:  # no piece of its own: spell it in bytes
                raw = unit[i].encode("utf-8", "replace")
                score = here + self.byte_score * len(raw)
                edges[i + 1].append((score, i, b"".join(self.bytes[b].to_bytes(4, "little") for b in raw)))
                best[i + 1] = max(best[i + 1], score)
            for end in range(i + 1, size + 1):
                node = level.get(unit[end - 1])
                if node is None:
                    break
                level, score, piece = node
                if score is not None:
                    score += here
                    edges[end].append((score, i, piece))
                    if score > best[end]:
                        best[end] = score
        # A hypothesis is what the ids behind a position cost over the best whole.
        # The forward scores are exact, so one way on from it costs nothing more:
        # it is followed to the start at once, and the others wait.  Each of them
        # stands for a result of just its cost, so no more than wanted are kept.
        found, order = [], 0
        open_ = [(0.0, 0, size, None)]
        while open_ and len(found) < self.n:
            lost, _, at, tail = open_.pop(0)
            wanted = self.n - len(found) - 1
            while at:
                most, way = best[at], None
                for edge in edges[at]:
                    score, start, piece = edge
                    if way is None and score == most:
                        way = edge
                    elif wanted:
                        cost = lost + most - score
                        if len(open_) < wanted or cost < open_[-1][0]:
                            order += 1
                            insort(open_, (cost, order, start, (piece, tail)))
                            del open_[wanted:]
                _, at, piece = way
                tail = piece, tail
            ids = []
            while tail:
                piece, tail = tail
                ids.append(piece)
            found.append((best[size] - lost, b"".join(ids)))
        return found

    def __missing__(self, unit: str) -> tuple[float, bytes, float]:
        (score, ids), *others = self.segmentations(unit)
        choices = score, ids, score - others[0][0] if others else inf
        if len(self) < MOST_UNITS and len(unit) < LONG_UNIT:
            self[unit] = choices
        return choices

    def best_of_text(self, text: str) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a whole text."""
        if not text:
            return [(0.0, b"")]
        units = UNIT.findall(" " + text)
        scores, ids, cost = zip(*map(self.__getitem__, units))
        whole, few, cost = sum(scores), self.n - 1, np.array(cost)
        near = np.sort(np.argpartition(cost, few)[:few]) if len(cost) > few else np.arange(len(cost))
        ways: list[tuple[float, dict]] = [(0.0, {})]
        for k in near:  # no other unit changes in the n best
            (score, _), *others = self.segmentations(units[k])
            ways = sorted([*ways, *((lost + score - less, {**changed, k: other})
                                    for lost, changed in ways for less, other in others)], key=itemgetter(0))[:self.n]
        out = []
        for lost, changed in ways:
            parts = list(ids) if changed else ids
            for k, other in changed.items():
                parts[k] = other
            out.append((whole - lost, b"".join(parts)))
        return out

    def text(self, ids: bytes) -> str:
        """The text of a segmentation, without the blank put before it."""
        ids = np.frombuffer(ids, dtype="<u4")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        letters = np.repeat(self.places[ids] - ends + sizes, sizes)
        return self.letters[letters + np.arange(len(letters))].tobytes()[1:].decode("utf-8", "replace")


# Letters, or other characters, with the blanks before them.
UNIT = regex.compile(r" *(?:\p{L}+|[^\p{L} ]+)| +")
_LOADED: dict[tuple[str, int], PieceModel] = {}


def piece_model(path: str, n: int = 1) -> PieceModel:
    """The model of a file, loaded once per process."""
    if (path, n) not in _LOADED:
        _LOADED[path, n] = PieceModel(path, n)
    return _LOADED[path, n]


def encode(docs: DataFrame, model: str, n: int = 2) -> DataFrame:
    """The ``n`` best segmentations of every text of ``docs`` (``doc_id``,
    ``text``), as rows ``doc_id``, ``rank`` (from 1), ``score``, ``ids``
    (little-endian unsigned 32-bit integers) and ``decoded``, the text that these
    ids decode to.

    ``model`` is a file that every executor can open.  A null text has no row,
    an empty one a single row without ids; a text with fewer than ``n``
    segmentations has fewer rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, rows, size = piece_model(model, n), [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                if isinstance(text, str):
                    found = pieces.best_of_text(text)
                    rows += [(doc, rank, score, ids, pieces.text(ids))
                             for rank, (score, ids) in enumerate(found, 1)]
                    size += sum(len(ids) for _, ids in found)
                if size > OUT_BYTES:
                    yield frame(rows)
                    rows, size = [], 0
        yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "rank", "score", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")  # as text, ids stay exact in pandas
    return (rows.mapInPandas(run, "doc_id string, rank int, score double, ids binary, decoded string")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def decode(ids: Column, model: str) -> Column:
    """The text of a column of ids; null stays null."""

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        pieces = piece_model(model)
        return pd.Series([None if x is None else pieces.text(x) for x in column], dtype=object)

    return text(ids)
