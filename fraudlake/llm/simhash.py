"""Near-duplicate groups by SimHash fingerprints and a Gray-order index.

A fingerprint summarises a text's word shingles in 64 bits.  Copies share one,
so only distinct fingerprints are compared.  Two fingerprints that differ in at
most d bits agree on all but d of any blocks the 64 bits are cut into, so the
top level of the index holds masked bit patterns: the values of every choice of
blocks that may agree.  Below a pattern, the fingerprints are sorted by their
rank in Gray order, which puts similar ones side by side.  Runs of neighbours
form nodes that keep the bits all their members share; two nodes whose shared
bits already differ too often are skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.operators.graph import component_labels

SEED = 42
LEAF = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash of one whole text: lower-cased A-Z, words split at ASCII white
    space, ``shingle`` consecutive words joined by a blank (all words, if
    fewer), each hashed by XXH64.  A bit is set if it is set in over half of
    the hashes.  No words give 0."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    span = min(shingle, len(words))
    starts = np.append(0, ends[:len(words) - span]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[span - 1:] - 1).tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a long (its bits read as a signed number)."""

    @F.pandas_udf("long")
    def make(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return make(text)


def gray_rank(code: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the Gray sequence."""
    rank = code.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Nodes:
    """Runs of ``LEAF`` members and the bits that all members of a run share."""

    def __init__(self, every: np.ndarray, some: np.ndarray):
        first = np.arange(0, len(every), LEAF)
        self.every = np.bitwise_and.reduceat(every, first)   # set in all members
        self.some = np.bitwise_or.reduceat(some, first)      # set in any member

    def close(self, a: int, others: np.ndarray, distance: int) -> np.ndarray:
        """Those of ``others`` whose members may lie within ``distance`` of a member of ``a``."""
        differ = (self.every[a] & ~self.some[others]) | (self.every[others] & ~self.some[a])
        return others[np.bitwise_count(differ) <= distance]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of every pair; the smallest position names a set."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def link_group(codes: np.ndarray, distance: int) -> np.ndarray:
    """For distinct codes in Gray order: the first position of each one's set,
    where sets are joined by pairs within ``distance`` bits."""
    root = np.arange(len(codes))
    leaves = Nodes(codes, codes)
    tops = Nodes(leaves.every, leaves.some)
    for a in range(len(tops.every)):
        near_tops = tops.close(a, np.arange(a, len(tops.every)), distance)
        below = (near_tops[:, None] * LEAF + np.arange(LEAF)).ravel()
        below = below[below < len(leaves.every)]
        for leaf in range(a * LEAF, min((a + 1) * LEAF, len(leaves.every))):
            near = leaves.close(leaf, below[below >= leaf], distance)
            mine = np.arange(leaf * LEAF, min((leaf + 1) * LEAF, len(codes)))
            for at in range(0, len(near), 256):
                theirs = (near[at:at + 256, None] * LEAF + np.arange(LEAF)).ravel()
                theirs = theirs[theirs < len(codes)]
                i, j = np.nonzero(np.bitwise_count(codes[mine][:, None] ^ codes[theirs]) <= distance)
                _merge(root, mine[i], theirs[j])
    return root


def _link_batches(distance: int):
    """Link the codes of every pattern; rows come sorted by pattern."""

    def linked(patterns: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
        order = np.lexsort((gray_rank(codes), patterns))
        patterns, codes = patterns[order], codes[order]
        root = np.arange(len(codes))
        first = np.flatnonzero(np.append(True, patterns[1:] != patterns[:-1]))
        size = np.diff(np.append(first, len(codes)))
        small = np.repeat(size <= LEAF, size)
        step = 1
        while True:  # all small groups at once: neighbours 1, 2, ... places apart
            i = np.flatnonzero(small[:-step] & (patterns[:-step] == patterns[step:])) if step < len(codes) else []
            if not len(i):
                break
            i = i[np.bitwise_count(codes[i] ^ codes[i + step]) <= distance]
            _merge(root, i, i + step)
            step += 1
        for at, n in zip(first[size > LEAF], size[size > LEAF]):
            root[at:at + n] = at + link_group(codes[at:at + n], distance)
        partner = codes[root]
        apart = partner != codes
        return pd.DataFrame({"code": codes[apart].view(np.int64), "partner": partner[apart].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["pattern"].iloc[-1]
            whole = (batch["pattern"] != last).to_numpy()
            if whole.any():
                ready = pd.concat([*held, batch[whole]])
                yield linked(ready["pattern"].to_numpy(), ready["code"].to_numpy().view(np.uint64))
                held = []
            held.append(batch[~whole])
        if held:
            ready = pd.concat(held)
            yield linked(ready["pattern"].to_numpy(), ready["code"].to_numpy().view(np.uint64))

    return run


def near_links(codes: DataFrame, distance: int = 3, group_rows: int = 4096) -> DataFrame:
    """Links (``code``, ``partner``) that connect all distinct ``code`` values
    within ``distance`` bits of each other, directly or through others.

    The number of blocks follows the number of codes, so that a pattern holds
    about as many codes at any size.  A pattern with more than ``group_rows``
    codes is split into cells, and every pair of cells is compared on its own,
    so that no task gets a whole crowded pattern."""
    n, blocks = codes.count(), distance + 1
    while n >> (64 // blocks * (blocks - distance)) > group_rows // 8 and blocks < distance + 5:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - distance):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    spread = codes.select("code", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "mask"))
    spread = spread.select("code", F.xxhash64("choice", F.col("code").bitwiseAND(F.col("mask"))).alias("pattern"))
    crowded = (spread.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_rows)
               .select("pattern", F.ceil(F.col("n") / group_rows).cast("int").alias("cells")))
    cell = F.pmod(F.xxhash64("code", F.lit("cell")), F.col("cells")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cells") - 1),
                        lambda other: F.xxhash64("pattern", F.least(other, cell), F.greatest(other, cell)))
    spread = (spread.join(crowded, "pattern", "left")
              .select("code", F.explode(F.when(F.col("cells").isNull(), F.array("pattern")).otherwise(pairs)).alias("pattern")))
    return (spread.repartition("pattern").sortWithinPartitions("pattern")
            .mapInPandas(_link_batches(distance), "code long, partner long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) whose fingerprints
    are linked by steps of at most ``distance`` differing bits.

    Returns a row per document: ``doc_id``, ``fingerprint`` (long),
    ``component_id``, the smallest id of its group, ``text_hash``, which tells
    texts with one ``doc_id`` apart, and ``stays``, true for a single text of each
    group: one with the smallest id (rows that repeat it are marked with it).
    Null and empty texts have fingerprint 0, which is linked like any other."""
    prints = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    # Rows without an id come last: they name a group only if none has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    codes = prints.groupBy(F.col("fingerprint").alias("code")).agg(first.alias("first")).checkpoint()
    links = near_links(codes.select("code"), distance)
    stars = links.select("partner", F.explode(F.array("code", "partner")).alias("code"))
    labels = component_labels(stars, "code", "partner")
    grouped = codes.join(labels, "code", "left").withColumn("label", F.coalesce("label", "code"))
    named = grouped.join(grouped.groupBy("label").agg(F.min("first").alias("of_all")), "label").select(F.col("code").alias("fingerprint"), "of_all")
    stays = F.col("doc_id").eqNullSafe(F.col("of_all.doc_id")) & (F.col("text_hash") == F.col("of_all.text_hash"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", F.col("of_all.doc_id").alias("component_id"), "text_hash", stays.alias("stays"))
