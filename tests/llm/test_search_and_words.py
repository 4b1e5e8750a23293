"""Ranked search, spelling variants and text quality against brute force and held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from fraudlake.llm import lexical_search, quality, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def ranked_by_hand(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every item."""
    bags = [(i, Counter(TERM.findall(lower(t or "")))) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in sorted(set(items)):
        found = []
        for doc, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in set(TERM.findall(lower(text))) if t in bag)
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -minus) for rank, (minus, _, _, doc) in enumerate(sorted(found, key=lambda x: x[:3])[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 24, 40])
def test_ranked_search_equals_scoring_every_document(spark, block_bytes):
    # Made-up texts with copies, ties, odd characters, nulls, a repeated row and ids above 2**53.
    rng = np.random.default_rng(4)
    words = ["river", "Boat", "ÄPFEL", "äpfel", "x1", "42", "the", "of", "stone", "½", "fish"]
    docs = [((1 << 60) + k if k % 7 == 0 else k, " ".join(rng.choice(words, rng.integers(1, 9)))) for k in range(120)]
    docs += [(500, None), (501, ""), (502, " ,.;"), (503, "fish " * 4000), (None, "river boat"), (3, docs[3][1]), (504, "river-boat_the~of")]
    items = [(1, "The RIVER, the boat!"), (2, "äpfel ½"), (3, "unknown words"), (4, "fish of stone"), (1, "The RIVER, the boat!"), (5, "...")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", spark.range(1).selectExpr("id").scalar())
    found = lexical_search.rank_documents(rows.repartition(5), spark.createDataFrame(items, "item_id long, text string"), k=12, block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == ranked_by_hand(docs, items, 12)


def test_ranked_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:k] + long_[k + 1:] == short for k in range(len(long_)))


def grouped_by_hand(texts: list[str | None]) -> list[tuple]:
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t or "")) if len(w) >= 5)
    n = {w: c for w, c in n.items() if c >= 3}
    form, others = {}, {}
    for w in n:
        others[w] = [v for v in n if near(w, v)]
        best = min(others[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(others[w]), n[form[w]] if form[w] else None))
    return sorted(out)


@pytest.mark.parametrize("group_rows", [4096, 10])
def test_spelling_variants_equal_comparing_all_words(spark, group_rows):
    # Made-up words of few letters, so that many are near each other.
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("abé"), rng.integers(4, 9))) for _ in range(700)]
    texts = [" ".join(rng.choice(words, 40)) for _ in range(150)] + ["aaaab " * 900, "aaaaa " * 400, "aaaba-" * 100, None, "", "B" * 5000, ("b" * 4999 + " ") * 3]
    texts += ["Été États étaté ÉTATÉ étàté|étaté|étaté|étàté|étàté 漢字漢字漢字"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(6)
    got = sorted((tuple(r) for r in spelling.variants(docs, group_rows=group_rows).collect()), key=lambda r: r[0])
    assert got == grouped_by_hand(texts)
    assert spelling.variants(docs.limit(0)).count() == 0


def test_quality_of_held_out_texts(spark):
    # Made-up sentences; the bad ones hold repeated words or marks.
    rng = np.random.default_rng(2)
    parts = ["ka", "to", "ri", "mu", "sel", "an"]
    rows = []
    for k in range(400):
        words = ["".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(rng.integers(5, 60))]
        bad = k % 4 == 0
        rows.append((k, " ".join([w + "&&&" for w in words] if bad and k % 8 else [w for w in words for _ in range(4)] if bad else words), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    net = quality.train(docs, docs.where("doc_id < 300"))
    told = docs.where("doc_id >= 300").select("label", (quality.score(docs, net) >= 0.5).cast("int").alias("told")).collect()
    assert sum(r["label"] == r["told"] for r in told) >= 97


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "fine words"), (2, "bad !!"), (3, None), (4, ""), (5, "x" * 300_000), (None, "é")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 0), (4, None), (5, 1)], "doc_id long, label int")
    scores = [r[0] for r in docs.select(quality.score(docs, quality.train(docs, labels))).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[2] == scores[3]
    assert quality.train(docs, labels.limit(0)) is None and quality.train(docs.limit(0), labels) is None
    assert {r[0] for r in docs.select(quality.score(docs, None)).collect()} == {0.5}


def test_the_network_sees_a_text_alone_and_whole(spark):
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(32, 127, n, dtype=np.uint8)) for n in (0, 1, 7, 8, 9, 12, 16, 100, 5000)]
    net = quality.fit(texts, np.arange(len(texts)) % 2.0, passes=1)
    together = quality.probability(net, texts)
    assert np.allclose(together, [quality.probability(net, [t])[0] for t in texts])
    # A change at the very end counts.
    symbol, starts = quality.symbols([texts[-1]])
    other, _ = quality.symbols([texts[-1][:-1] + b"\n"])
    last = [np.maximum(*quality.responses(net, s, starts))[-1] for s in (symbol, other)]
    assert not np.allclose(*last)


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    texts, labels = [bytes(rng.integers(97, 110, 60, dtype=np.uint8)) for _ in range(5)], np.array([0, 1, 1, 0, 1.0])
    net = quality.fit(texts, labels, passes=1)
    net = quality.ByteNetwork(*[getattr(net, n).astype(np.float64) for n in ("vectors", "filters", "offsets", "weights", "bias")])

    def loss() -> float:
        p = quality.probability(net, texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = quality._gradients(net, texts, labels)
    for name in ("vectors", "filters", "offsets", "weights", "bias"):
        value, g = getattr(net, name), getattr(found, name)
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, step = value[at], 1e-5
        value[at] = before + step
        up = loss()
        value[at] = before - step
        down = loss()
        value[at] = before
        assert np.isclose((up - down) / (2 * step), g[at], rtol=1e-3, atol=1e-7), name
