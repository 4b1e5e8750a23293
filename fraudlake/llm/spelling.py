"""Spelling variants: words one edit apart, grouped under the more frequent form.

Two words are near if one inserted, deleted or replaced code point turns one
into the other, that is, if the prefix and the suffix that they share together
reach the longer word's length less one.  Words that may be near share the first
or the last half of their code points, so these halves deal the vocabulary out
to groups.  Within a group, words are rows of padded code-point matrices, and
pairs of blocks of such rows are compared as a whole, column by column.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.session import shared_dir

# Letters of Latin-1, lower-cased only in A-Z; other characters become "?".
WORD = r"[a-z\xc0-\xff]{%d,}"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MOST_HELD = 400_000      # distinct words that a task counts before it passes them on
BLOCK = 256              # words in a block
GROUP_ROWS = 4096        # words of one half that a single task compares


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all whole texts of
    ``docs`` (``text``), for words of at least ``shortest`` letters that occur
    ``fewest`` times or more.  Null texts have no words."""
    runs = re.compile((WORD % shortest).encode("latin-1"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if isinstance(text, str):
                    held.update(runs.findall(text.encode("latin-1", "replace").translate(LOWER)))
                if len(held) >= MOST_HELD:
                    yield frame(held)
                    held.clear()
        yield frame(held)

    def frame(held: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in held], "n": list(held.values())})

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def _columns(words: list[str]) -> np.ndarray:
    """The words' code points, padded, a column of the result for each word."""
    width = max(map(len, words))
    rows = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(rows.encode("utf-32-le"), dtype=np.uint32).reshape(-1, width).T.copy()


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of words, on how many columns they agree from the start."""
    alike = np.ones((a.shape[1], b.shape[1]), dtype=bool)
    n = np.zeros(alike.shape, dtype=np.int32)
    for x, y in zip(a, b):
        alike &= x[:, None] == y
        if not alike.any():
            break
        n += alike
    return n


def near_pairs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all near pairs in ``rows``, which are sorted by group.

    ``longer`` is the length of the longer word of the pairs that a group is
    made for, ``by_end`` tells which half its words share.  Words that share
    both halves are near by the group of their first half alone, and words of
    one part of a split group by the tile in which this part stands alone."""
    words = rows["word"].tolist()
    length = np.array([len(w) for w in words])
    tile, longer, by_end, part, whole = (rows[c].to_numpy() for c in ("tile", "longer", "by_end", "part", "whole"))
    starts_group = (tile[1:] != tile[:-1]) | (longer[1:] != longer[:-1]) | (by_end[1:] != by_end[:-1])
    group = np.append(0, np.cumsum(starts_group))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    starts = range(0, len(words), BLOCK)
    forward = [_columns(words[s:s + BLOCK]) for s in starts]
    backward = [_columns([w[::-1] for w in words[s:s + BLOCK]]) for s in starts]
    for a, s in enumerate(starts):
        mine = slice(s, s + BLOCK)
        for b in range(a, len(starts)):
            theirs = slice(starts[b], starts[b] + BLOCK)
            if group[theirs][0] != group[mine][-1] and a != b:
                break
            meet = group[mine][:, None] == group[theirs]
            meet &= np.maximum(length[mine][:, None], length[theirs]) == longer[mine][:, None]
            meet &= whole[mine][:, None] | (part[mine][:, None] != part[theirs])
            if a == b:
                meet = np.triu(meet, 1)
            if not meet.any():
                continue
            first, last = _shared(forward[a], forward[b]), _shared(backward[a], backward[b])
            half = (longer[mine] // 2)[:, None]
            meet &= (first + last >= longer[mine][:, None] - 1) & ((first >= half) != by_end[mine][:, None])
            i, j = np.nonzero(meet)
            found.append((i + s, j + starts[b]))
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([i for i, _ in found] or [none]), np.concatenate([j for _, j in found] or [none])


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word with near ones in ``rows``: their number, and the most frequent of them."""
    i, j = near_pairs(rows)
    mine, other = np.append(i, j), np.append(j, i)
    word, n = rows["word"].to_numpy(dtype=object), rows["n"].to_numpy()
    place = np.empty(len(rows), dtype=np.int64)
    place[np.argsort(word, kind="stable")] = np.arange(len(rows))
    order = np.lexsort((place[other], -n[other], mine))
    mine, other = mine[order], other[order]
    at, first, near = np.unique(mine, return_index=True, return_counts=True)
    return pd.DataFrame({"word": word[at], "n_near": near, "best_n": n[other[first]], "best": word[other[first]]})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by group; whole groups are compared together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        open_ = (batch["tile"] == batch["tile"].iloc[-1]).to_numpy()
        if not open_.all():
            yield _summed(pd.concat([*held, batch[~open_]], ignore_index=True))
            held = []
        elif held and held[-1]["tile"].iloc[-1] != batch["tile"].iloc[0]:
            yield _summed(pd.concat(held, ignore_index=True))
            held = []
        held.append(batch[open_])
    if held:
        yield _summed(pd.concat(held, ignore_index=True))


def near_words(words: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """For every word of ``words`` (``word``, ``n``; no word twice) that has
    near ones: their number ``n_near``, and the most frequent of them as ``best``
    with its ``best_n``, ties to the first in code-point order.

    A half shared by more than ``group_rows`` words is split into parts, and
    each pair of parts is compared on its own."""
    length = F.length("word")
    halves = F.array(*[F.struct((length + more).alias("longer"), F.lit(by_end).alias("by_end")) for more in (0, 1) for by_end in (False, True)])
    first = F.floor(F.col("longer") / 2).cast("int")
    half = F.when(F.col("by_end"), F.expr("right(word, longer - int(longer / 2))")).otherwise(F.substring("word", F.lit(1), first))
    dealt = (words.select("word", "n", F.inline(halves))
             .select("word", "n", "longer", "by_end", F.xxhash64("longer", "by_end", half).alias("tile")))
    crowded = (dealt.groupBy("tile").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > group_rows)
               .select("tile", F.ceil(F.col("rows") / group_rows).cast("int").alias("parts")))
    part = F.coalesce(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.lit(0))
    tiles = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda other: F.struct(
        F.when(F.col("parts").isNull(), F.col("tile")).otherwise(F.xxhash64("tile", F.least(other, "part"), F.greatest(other, "part"))).alias("tile"),
        (other == F.col("part")).alias("whole")))
    rows = (dealt.join(crowded, "tile", "left").withColumn("part", part)
            .select("word", "n", "longer", "by_end", "part", F.inline(tiles)))
    found = (rows.repartition("tile").sortWithinPartitions("longer", "by_end", "tile")
             .mapInPandas(_compare, "word string, n_near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("of"))
            .select("word", "n_near", (-F.col("of.minus_n")).alias("best_n"), F.col("of.best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` that has one to the last, ``root``.

    Each round doubles the steps taken, and every form is more frequent than
    its word by a constant factor, so few rounds are needed."""
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def variants(docs: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Group the words of ``docs`` (``text``) with their more frequent near forms.

    Returns a row per word: ``word``, its ``form`` (the most frequent near word,
    if it occurs at least ``times`` as often, else null), the ``root`` at the end
    of the chain of forms (the word itself without one), and ``n``, ``n_near`` and
    ``form_n``.  Repeated documents count each time; an empty table has no words."""
    if times < 2:
        raise ValueError("a form must be more frequent than its word, else chains of forms need not end")
    shared_dir(docs.sparkSession)  # makes sure a checkpoint folder is set
    words = word_counts(docs, shortest, fewest).checkpoint()
    told = words.join(near_words(words, group_rows), "word", "left")
    strong = F.col("best_n") >= times * F.col("n")
    forms = told.select("word", F.when(strong, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                        F.when(strong, F.col("best_n")).alias("form_n")).checkpoint()
    return (forms.join(last_forms(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
