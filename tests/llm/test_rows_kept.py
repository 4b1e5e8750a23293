"""No row, text or id gets lost: repeated rows, repeated and null ids, ids that no double can hold."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from fraudlake.llm import digest_index, lm_scores, packing, perspectives, queries, secret_scan, segmentation, vector_search, warc
from fraudlake.session import run_dir

BIG = (1 << 60) + 1
# Made-up texts: a repeated row, two texts under one id, a copy, large and null ids.
ROWS = [(3, "one two three four"), (3, "quite another text, seen nowhere else"), (4, "one two three  four"), (BIG, "words that belong to a large id"),
        (BIG, "words that belong to a large id"), (None, "a text without an id"), (None, "a text without an id"), (9, "one two threefour")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in ROWS], COLUMNS).repartition(3)


def test_exact_copies_go_and_unique_texts_stay(spark, tiny, docs):
    left = corpus_pipeline.drop_exact_copies(spark, docs, tiny)
    assert left.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter([ROWS[1], ROWS[2], ROWS[3], ROWS[5]])


def test_near_copies_go_and_unique_texts_stay(spark, tiny, docs):
    left = corpus_pipeline.drop_near_copies(spark, docs, tiny).collect()
    assert Counter((r["doc_id"], r["text"]) for r in left) == Counter([ROWS[0], ROWS[1], ROWS[3], ROWS[5], ROWS[7]])


def kept_by_hand(rows: list[tuple]) -> Counter:
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0))
    out: Counter = Counter()
    for i, t in rows:
        text = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        _, none, best = min(groups[text])
        out[i, None if none else best, len(groups[text]), hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


def test_one_row_of_each_text_is_kept_and_a_repeated_batch_changes_nothing(spark, docs):
    index = digest_index.DigestIndex(spark, run_dir(spark, "digests"), buckets=4)
    first, again = (digest_index.deduplicate(docs, index).collect() for _ in range(2))
    for rows in (first, again):
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"], bytes(r["digest"]).hex()) for r in rows) == kept_by_hand(ROWS)
        assert Counter((r["doc_id"], r["kept"]) for r in rows if r["kept"]) == {(4, True): 1, (3, True): 1, (BIG, True): 1, (None, True): 1}
    assert index.rows().count() == 4
    index.drop()


@pytest.mark.parametrize("query", [queries.exact_copies])
def test_exact_copies_of_odd_tables(spark, data_dir, query):
    root = os.path.join(data_dir, "odd")
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    told = query(spark, root).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in told) == kept_by_hand(rows)
    kept = [r for r in told if r["kept"]]
    assert len({r["text_sha256"] for r in kept}) == len(kept) == len({r["text_sha256"] for r in told})


def test_pages_keep_their_ids(spark):
    # Made-up pages: equal payloads of a null, a large and a repeated id.
    html = "<p>" + "made up " * 30
    pages = [(None, "u", html), (BIG, "u", html), (BIG, "u", html), (BIG + 1, None, html), (5, "v", "short"), (5, "v", "short")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = warc.read_archives(warc.write_archives(frame, run_dir(spark, "archives"))).collect()
    assert Counter((r["record_id"], r["record_type"], r["refers_to"]) for r in rows) == Counter({
        ("urn:page:", "revisit", f"urn:page:{BIG}"): 1, (f"urn:page:{BIG}", "response", None): 1, (f"urn:page:{BIG}", "revisit", f"urn:page:{BIG}"): 1,
        (f"urn:page:{BIG + 1}", "revisit", f"urn:page:{BIG}"): 1, ("urn:page:5", "response", None): 2})


def test_ids_are_exact_after_python_workers(spark, docs):
    ranks = queries.tokenizer_file(queries.BYTE_RANKS)
    models = lm_scores.train(docs.withColumn("in_target", docs["lang"] == "en"), ranks)
    for rows in (packing.pack(docs, ranks), segmentation.encode(docs, queries.tokenizer_file(queries.PIECES), n=1),
                 lm_scores.cross_entropy_difference(docs, models, ranks)):
        assert {r["doc_id"] for r in rows.select("doc_id").collect()} == {3, 4, 9, BIG, None}
    secret = spark.createDataFrame([(BIG, "token = 0123456789abcdef", "s"), (None, "token = 0123456789abcdef", "s")], "doc_id long, text string, source string")
    assert {r["doc_id"] for r in secret_scan.scan(secret, None).collect()} == {BIG, None}


def test_a_mark_for_a_texts_end_is_one_token():
    text = "before <|endoftext|> after<|endoftext|>  \n x"
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = packing.token_ids(text, queries.tokenizer_file(queries.BYTE_RANKS))
    assert ids == reference.encode(text, add_special_tokens=False).ids and ids.count(50256) == 2


def test_repeated_queries_and_large_components(spark):
    # Made-up vectors; the last ones have components beyond 32 bits.
    vectors = [(k, [k, 10 - k, 3]) for k in range(10)] + [(20, [1 << 35, 0, 1]), (21, [1, 1, 1])]
    frame = spark.createDataFrame([*vectors, vectors[0], vectors[0]], "vec_id long, vector array<long>")
    rows = vector_search.top_k(vector_search.build_index(frame.dropDuplicates()), frame.where("vec_id IN (0, 21)"), k=3).collect()
    for query, own in ((0, vectors[0][1]), (21, vectors[-1][1])):
        want = sorted(((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != query))[:3]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query) == [(n, i, -s) for n, (s, i) in enumerate(want, 1)]


def test_dialogue_turns_stay(spark):
    # Made-up turns: alike ones without a number, and speakers with similar names.
    turns = [(1, None, "ann", "yes"), (1, None, "ann", "yes"), (1, 1, "ann b", "I"), (1, 2, "ann_b", "You"), (1, 0, "system", "Be kind")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert Counter((r["part"], r["perspective"]) for r in rows) == {(-1, "ann"): 2, (0, "ann_b"): 1, (0, "ann%5Fb"): 1}
    assert all("Be kind" in r["text"] for r in rows)
    assert perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").limit(0)).count() == 0


def test_later_parts_show_what_was_said_before(spark):
    # A made-up dialogue of 25 turns.
    turns = [(1, k, "ann" if k % 2 else "bob", f"word{k}.") for k in range(25)]
    out = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), turns_per_example=10, context=3)
    learnt: Counter = Counter()
    for r in out.collect():
        first = max(0, 10 * r["part"] - 3)
        assert re.findall(r"word(\d+)\.", r["text"]) == [str(k) for k in range(first, min(25, 10 * r["part"] + 10))]
        learnt.update(r["text"][s["start"]:s["start"] + s["length"]] for s in r["spans"])
    assert learnt == {f"word{k}.<|im_end|>": 1 for k in range(25)}
