"""Corpus operators on small made-up rows, against brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from fraudlake.llm import digest_index, language, lm_scores, packing, queries, secret_scan, segmentation, simhash
from fraudlake.session import run_dir

DOCS = "doc_id long, text string, lang string, source string, score double"
# Made-up texts: nulls, blanks, ties, copies, odd characters and a long one.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Hello  world"), (5, "hello world"), (6, "Helloworld "), (7, "Straße ﬁ ½ 漢字 🙂\x00end"),
       (8, "<|endoftext|> don't  \n\n stop"), (9, "word " * 3000), (10, "12345 !!"), (11, "Hello  world"), (None, "no id"), (12, "x" * 5000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None, None, 0.5) for i, t in ODD], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


RANKS = queries.tokenizer_file(queries.BYTE_RANKS)
PIECES = queries.tokenizer_file(queries.PIECES)


def test_packing_covers_every_id_once(odd, nothing):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(odd, RANKS, window=64).toPandas()
    for doc, text in ODD:
        mine = rows[rows["doc_id"].isna() if doc is None else rows["doc_id"] == doc].sort_values("start")
        want = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(bytes(x) for x in mine["ids"]), dtype="<u4").tolist() == want
        assert list(mine["start"]) == [0, *np.cumsum(mine["length"])[:-1]]
        assert (mine["doc_tokens"] == len(want)).all()
    sizes = rows.groupby("sequence_id")["length"].sum()
    assert sizes.max() == 64 and (sizes < 64).sum() <= 8  # at most one open sequence per partition
    for _, parts in rows.sort_values("offset").groupby("sequence_id"):
        assert list(parts["offset"]) == [0, *np.cumsum(parts["length"])[:-1]]
    assert packing.pack(nothing, RANKS).count() == 0


def test_packing_puts_similar_documents_together():
    topics = [np.arange(k * 1000, k * 1000 + 40) for k in range(4)]
    docs = [np.append(topics[n % 4], 0) for n in range(16)]
    mates: dict[int, set[int]] = {}
    for doc, _, _, sequence, _ in packing.pack_shard(docs, window=82):
        mates.setdefault(sequence, set()).add(doc % 4)
    assert all(len(m) == 1 for m in mates.values())


def test_neighbours_are_ranked_by_all_terms():
    rng = np.random.default_rng(6)
    docs = [rng.integers(0, 400, rng.integers(1, 120)) ** 2 // 400 for _ in range(90)]
    mean = np.mean([len(d) for d in docs])
    df = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=400)
    idf = np.log(1 + (len(docs) - df + 0.5) / (df + 0.5))

    def bm25(seed: np.ndarray, doc: np.ndarray) -> float:
        tf = np.bincount(doc, minlength=400)[np.unique(seed)]
        return (idf[np.unique(seed)] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))).sum()

    got = packing.Bm25Shard(docs).scores(np.arange(90))
    want = np.array([[bm25(a, b) for b in docs] for a in docs])
    apart = ~np.eye(90, dtype=bool)
    assert np.allclose(got[apart], want[apart], rtol=1e-4, atol=1e-4)


def test_windows_of_short_documents_stay_with_one_topic():
    docs = [np.array([k % 3 * 100 + 1, k % 3 * 100 + 2, 1000 + k]) for k in range(180)]
    mates: dict[int, set[int]] = {}
    for doc, _, _, sequence, _ in packing.pack_shard(docs, window=90):
        mates.setdefault(sequence, set()).add(doc % 3)
    assert len(mates) == 6 and all(len(m) == 1 for m in mates.values())


def test_packing_finds_similar_documents_across_the_table(spark):
    # Made-up texts of 12 topics, each of which is spread over all partitions.
    rng = np.random.default_rng(7)
    words = np.array(["".join(rng.choice(list("abcdefghiklmnoprstuvw"), 7)) for _ in range(12 * 40)]).reshape(12, 40)
    docs = spark.createDataFrame([(k, " ".join(rng.choice(words[k % 12], 60))) for k in range(1200)], "doc_id long, text string").repartition(100)
    rows = packing.pack(docs, RANKS, window=1024).toPandas()
    topics = rows.groupby("sequence_id")["doc_id"].agg(lambda ids: len(set(ids % 12)))
    assert (topics == 1).mean() > 0.7


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_direct_computation():
    assert [simhash.fingerprint_of(t) for _, t in ODD] == [plain_fingerprint(t) for _, t in ODD]


def brute_sets(codes: np.ndarray, distance: int) -> list[int]:
    root = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (int(codes[i]) ^ int(codes[j])).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def made_up_codes(seed: int, n: int) -> np.ndarray:
    """Random codes, chains of near ones and a crowded neighbourhood."""
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    for k in range(n // 2, n):
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        codes[k] = codes[rng.integers(0, k if k % 3 else 3)] ^ np.uint64(sum(1 << int(b) for b in flips))
    return np.unique(codes)


@pytest.mark.parametrize("group_rows", [4096, 20])
def test_near_links_connect_what_brute_force_connects(spark, group_rows):
    codes = made_up_codes(1, 400)
    links = simhash.near_links(spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long"), 3, group_rows).collect()
    want, place, root = brute_sets(codes, 3), {int(c): k for k, c in enumerate(codes.view(np.int64))}, list(range(len(codes)))
    for a, b in links:
        low, high = sorted((root[place[a]], root[place[b]]))
        root = [low if r == high else r for r in root]
    assert root == want


def test_crowded_groups_use_the_node_levels():
    codes = made_up_codes(2, 900)
    codes = codes[np.argsort(simhash.gray_rank(codes), kind="stable")]
    assert simhash.link_group(codes, 3).tolist() == brute_sets(codes, 3)


def test_near_duplicates_of_odd_rows(odd, nothing):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert len(rows) == len(ODD)
    assert rows[1]["component_id"] == rows[2]["component_id"] == rows[3]["component_id"] == 1
    assert rows[4]["component_id"] == rows[5]["component_id"] == rows[11]["component_id"] == 4
    assert rows[None]["component_id"] is None
    assert simhash.near_duplicates(nothing).count() == 0


def test_digest_index_keeps_one_and_remembers(spark, odd, nothing):
    index = digest_index.DigestIndex(spark, run_dir(spark, "digests"), buckets=4)
    rows = {r["doc_id"]: r for r in digest_index.deduplicate(odd, index).collect()}
    assert {i for i, r in rows.items() if r["kept"]} == {3, 4, 5, 7, 8, 9, 10, 12, None}
    assert rows[6]["keep_id"] == 4 and rows[6]["group_size"] == 3 and rows[5]["group_size"] == 1
    assert bytes(rows[4]["digest"]).hex() == hashlib.sha256(b"Helloworld").hexdigest()
    later = spark.createDataFrame([(50, "Hello world"), (51, "new"), (52, "n ew")], "doc_id long, text string")
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in digest_index.deduplicate(later, index).collect()}
    assert again == {50: (4, False), 51: (52, False), 52: (52, True)}
    assert digest_index.deduplicate(nothing, index).count() == 0
    assert index.rows().count() == 9 + 1


def test_language_of_held_out_texts(spark, odd, nothing):
    # Made-up sentences of two invented languages.
    rng = np.random.default_rng(3)
    parts = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ött", "wel", "ing"]}
    rows = [(k, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(12)), lang) for k in range(80) for lang in parts]
    docs = spark.createDataFrame(rows, "key long, text string, lang string")
    trees = language.train(docs.where("key < 40"), min_context=2)
    told = docs.where("key >= 40").select("lang", language.identify(docs, trees)["lang_pred"].alias("told")).collect()
    assert len(told) == 80 and all(r["lang"] == r["told"] for r in told)
    unknown = {r["doc_id"] for r in odd.select("doc_id", language.identify(odd, trees)["lang_pred"].alias("p")).collect() if r["p"] == "und"}
    assert unknown == {1, 2, 3, 10}
    assert language.train(nothing.withColumnRenamed("doc_id", "key")) is None


def test_code_lengths_are_those_of_a_distribution(spark):
    rows = [(k, t, "aa") for k, t in enumerate(["abracadabra", "abra cad", "banana band"] * 9)]
    trees = language.train(spark.createDataFrame(rows, "key long, text string, lang string"), min_context=1)
    mass = np.exp2(-trees.costs.reshape(-1, trees.symbols).astype(float)).sum(axis=1)
    assert np.allclose(mass, 1, atol=1e-4)
    both = language.code_lengths(trees, ["abra", "", "cadabra zz"])
    assert both[1, 0] == 0 and np.allclose(both[2], language.code_lengths(trees, ["cadabra zz"])[0])


def test_secrets_are_masked_and_other_values_stay(spark, nothing):
    # Made-up credentials and made-up harmless values.
    rng = np.random.default_rng(5)
    hexes = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(60)]
    rows = [(k, f'text with token = "{h}" and more', "src") for k, h in enumerate(hexes)]
    rows += [(100 + k, f"write to user{k}.name@mail{k}.example.com or call 5550{k:09d}", "src") for k in range(60)]
    docs = spark.createDataFrame([*rows, (300, None, None), (301, "", None)], "doc_id long, text string, source string")
    forest = secret_scan.train(secret_scan.with_evident_labels(secret_scan.findings(docs.where("doc_id % 2 = 0"))))
    text = {r[0]: r[1] for r in docs.select("doc_id", secret_scan.redacted(docs, forest)).collect()}
    assert all(text[k] == 'text with token = "[secret]" and more' for k in range(60))
    assert all(text[r[0]] == r[1] for r in rows[60:]) and text[300] is None and text[301] == ""
    assert secret_scan.train(secret_scan.with_evident_labels(secret_scan.findings(nothing))) is None
    assert secret_scan.scan(nothing, None).count() == 0


# Made-up credentials.
@pytest.mark.parametrize("text, value", [
    ('password = "Tr0ub4d0r"', "Tr0ub4d0r"), ('password: "correct-horse-battery"', "correct-horse-battery"), ("password=correcthorsebattery", "correcthorsebattery"),
    ("{'api_key': 'correct horse battery'}", "correct horse battery"), ("SECRET_KEY=abcdefgh;", "abcdefgh"), ("token = x9&x9&x9&x9&x9", "x9&x9&x9&x9&x9")])
def test_every_value_after_a_credential_name_is_a_candidate(spark, text, value):
    assert [text[a:b] for a, b in secret_scan.candidates(text)] == [value]
    found = secret_scan.findings(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string"))
    assert secret_scan.with_evident_labels(found).where("label = 0").count() == 0


def test_short_and_plain_credentials_are_masked(spark):
    # Made-up credentials and made-up harmless values.
    rng = np.random.default_rng(5)
    rows = [(k, f'text with token = "{"".join(rng.choice(list("0123456789abcdef"), 40))}" and more', "src") for k in range(60)]
    rows += [(100 + k, f"write to user{k}.name@mail{k}.example.com or call 5550{k:09d}", "src") for k in range(60)]
    rows += [(200, 'text with password = "Tr0ub4d0r" and more', "src"), (201, 'text with password: "correct-horse-battery" and more', "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    forest = secret_scan.train(secret_scan.with_evident_labels(secret_scan.findings(docs)))
    text = {r[0]: r[1] for r in docs.select("doc_id", secret_scan.redacted(docs, forest)).collect()}
    assert text[200] == 'text with password = "[secret]" and more' and text[201] == 'text with password: "[secret]" and more'


def test_the_forest_tells_ordinary_words_from_credentials(spark):
    # Made-up credentials and harmless values; none of the values judged here was learned from.
    rng = np.random.default_rng(6)
    rows = [(k, f'text with token = "{"".join(rng.choice(list("0123456789abcdef"), 40))}" and more', "src") for k in range(60)]
    rows += [(100 + k, f"write to user{k}.name@mail{k}.example.com or call 5550{k:09d}", "src") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    forest = secret_scan.train(secret_scan.with_evident_labels(secret_scan.findings(docs)))
    plain = ["password: required", "secret: ingredients of", "Password: reminder was sent", "token: absolutely nothing", "secret = happiness", "password: anything."]
    given = ['password: "correct-horse-battery"', "password=purplemonkeydishwasher", "secret = kXwqPzRtLmVbNs", 'api_key="Zebra_violin_copper_moon"', "passwd=hunter2hunter2"]
    judged = spark.createDataFrame([(k, t, "src") for k, t in enumerate(plain + given)], "doc_id long, text string, source string")
    told = {r["doc_id"]: r["probability"] for r in secret_scan.scan(judged, forest).collect()}
    assert [k for k, p in sorted(told.items()) if p >= 0.5] == list(range(len(plain), len(plain) + len(given))), told


def test_cross_entropy_difference_prefers_the_target(spark, odd, nothing):
    words = {True: "river boat water fish", False: "court judge trial law"}
    rows = [(k, " ".join(np.random.default_rng(k).permutation(words[k % 4 == 0].split() * 5)), k % 4 == 0) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, in_target boolean")
    models = lm_scores.train(docs, RANKS)
    score = {r["doc_id"]: r["difference"] for r in lm_scores.cross_entropy_difference(docs, models, RANKS).collect()}
    assert max(score[k] for k in range(0, 80, 4)) < min(score[k] for k in range(80) if k % 4)
    scored = {r["doc_id"]: r for r in lm_scores.cross_entropy_difference(odd, models, RANKS).collect()}
    assert scored[1]["difference"] is None and scored[2]["tokens"] == 0 and scored[9]["difference"] is not None
    assert lm_scores.train(docs.withColumn("in_target", docs["in_target"] & False), RANKS) is None
    assert lm_scores.cross_entropy_difference(nothing, models, RANKS).count() == 0


@pytest.mark.parametrize("common_pairs", [1 << 21, 40, 0])
def test_losses_come_from_exact_pair_counts(spark, monkeypatch, common_pairs):
    monkeypatch.setattr(lm_scores, "COMMON_PAIRS", common_pairs)
    rng = np.random.default_rng(8)
    # Made-up token ids with far more distinct pairs than repeated ones.
    ids = [np.append(rng.integers(0, 50_000, 60_000), rng.integers(0, 5, 200)) for _ in range(100)]
    docs = spark.createDataFrame([(k, x.astype("<u2").tobytes(), k < 20) for k, x in enumerate(ids)], "doc_id long, ids binary, in_target boolean")
    pairs = [np.append(lm_scores.START, x[:-1]) * lm_scores.WORDS + x for x in ids]
    models = lm_scores.train(docs, RANKS)
    for own in (True, False):  # documents that the models have counted, and the same ones taken as new
        asked = docs.where("doc_id % 15 = 0") if own else docs.where("doc_id % 15 = 0").drop("in_target")
        rows = lm_scores.cross_entropy_difference(asked, models, RANKS).collect()
        assert sorted(r["doc_id"] for r in rows) == [0, 15, 30, 45, 60, 75, 90]
        for name, part in (("target_loss", range(20)), ("background_loss", range(100))):
            scale = sum(map(len, pairs[:20])) / sum(len(pairs[k]) for k in part)
            for r in rows:
                mine = pairs[r["doc_id"]]
                pair, n = np.unique(np.concatenate([pairs[k] for k in part if not own or k != r["doc_id"]]), return_counts=True)
                token = np.bincount(pair % lm_scores.WORDS, n, lm_scores.WORDS) * scale
                context = np.bincount(pair // lm_scores.WORDS, n, lm_scores.WORDS) * scale
                at = np.minimum(np.searchsorted(pair, mine), len(pair) - 1)
                count = np.where(pair[at] == mine, n[at], 0) * scale
                alone = (token[mine % lm_scores.WORDS] + 1 / lm_scores.WORDS) / (token.sum() + 1)
                share = (count + lm_scores.PRIOR * alone) / (context[mine // lm_scores.WORDS] + lm_scores.PRIOR)
                assert r["tokens"] == len(mine) and np.isclose(r[name], -np.log(share).mean(), atol=1e-6)


def all_ways(model: segmentation.PieceModel, unit: str) -> list[float]:
    """Scores of all segmentations of a unit, best first."""
    if not unit:
        return [0.0]
    out = []
    for n in range(1, min(len(unit), 16) + 1):
        piece = model.pieces.get(unit[:n])
        score = piece[0] if piece else model.byte_score * len(unit[0].encode()) if n == 1 else None
        if score is not None:
            out += [score + rest for rest in all_ways(model, unit[n:])]
    return sorted(out, reverse=True)


@pytest.mark.parametrize("text", ["the cat", "a  bb c", "aaaa", "½ x", "hello", "is,so", "m².\n"])
def test_best_segmentations_are_the_best_of_all(text):
    model = segmentation.PieceModel(PIECES, 6)
    want = all_ways(model, " " + text)[:6]
    assert np.allclose([score for score, _ in model.best_of_text(text)], want)


def test_segmentations_decode_to_the_text(odd, nothing):
    rows = segmentation.encode(odd, PIECES, n=3)
    texts = rows.select("doc_id", "rank", segmentation.decode(rows["ids"], PIECES).alias("text")).collect()
    want = dict(ODD)
    assert all(r["text"] == want[r["doc_id"]] for r in texts)
    assert all(r["decoded"] == want[r["doc_id"]] for r in rows.collect())
    assert {r["doc_id"] for r in texts} == {i for i, t in ODD if t is not None}
    ids = rows.where("doc_id = 7").orderBy("rank").collect()
    assert len({zlib.crc32(bytes(r["ids"])) for r in ids}) == 3 and ids[0]["score"] >= ids[1]["score"] >= ids[2]["score"]
    assert segmentation.encode(nothing, PIECES).count() == 0
