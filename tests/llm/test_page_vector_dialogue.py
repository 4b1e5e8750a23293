"""Archives, vector search and dialogues on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from fraudlake.llm import perspectives, vector_search, warc
from fraudlake.session import run_dir

# Made-up pages: copies, short copies, nulls, an empty page and odd urls.
PAGES = [(3, "http://a.example/x y", "<p>" + "same " * 50), (1, None, "<p>" + "same " * 50), (2, "http://b.example/ü\r\nX: 1", "short"),
         (4, "http://c.example", "short"), (5, "http://d.example", None), (6, "http://e.example", ""), (7, "http://f.example", "ö\r\n\r\n" * 40)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    paths = warc.write_archives(pages, run_dir(spark, "archives"))
    rows = {r["record_id"]: r for r in warc.read_archives(paths).collect()}
    assert len(rows) == len(PAGES) and all(r["problem"] is None for r in rows.values())
    for page, _, html in PAGES:
        row = rows[f"urn:page:{page}"]
        assert row["payload_bytes"] == len((html or "").encode())
        assert row["record_type"] == ("revisit" if page == 3 else "response")
        assert row["refers_to"] == ("urn:page:1" if page == 3 else None)
        assert bytes(row["payload"]) == (b"" if page == 3 else (html or "").encode())
    assert rows["urn:page:3"]["payload_digest"] == rows["urn:page:1"]["payload_digest"]
    assert warc.write_archives(pages.limit(0), run_dir(spark, "archives")).count() == 0


def test_broken_archives_are_reported(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    path = warc.write_archives(pages, run_dir(spark, "archives")).first()["path"]
    store, place = warc._store(path)
    with store.open_input_stream(place) as source:
        data = source.read()
    offsets = [offset for offset, _ in warc.frames(path)]
    with store.open_output_stream(place + ".cut") as out:  # deliberately cut within the last record
        out.write(data[:offsets[-1] + 20])
    with store.open_output_stream(place + ".bare") as out:  # deliberately without its dictionary
        out.write(data[offsets[0]:])
    rows = warc.read_archives(spark.createDataFrame([(path + ".cut",), (path + ".bare",)], "path string")).collect()
    assert [r["problem"] for r in rows if r["path"].endswith(".bare")] == ["no dictionary frame at the start"]
    cut = [r["problem"] for r in rows if r["path"].endswith(".cut")]
    assert cut[:-1] == [None] * (len(offsets) - 1) and "cut short" in cut[-1]


@pytest.mark.parametrize("record, problem", [
    (b"HTTP/1.1 200 OK\r\n\r\n", "no WARC header"),
    (b"WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n", "lacks"),
    (warc.record_bytes("urn:x", "u", "2024-01-01T00:00:00Z", b"abc", 3, "00", None)[:-5], "content length"),
    (warc.record_bytes("urn:x", "u", "2024-01-01T00:00:00Z", b"abc", 4, "00", None), "HTTP content length"),
])
def test_records_with_wrong_headers_or_lengths(record, problem):
    with pytest.raises(warc.Malformed, match=problem):
        warc.parse_record(record)


@pytest.mark.parametrize("shard_rows", [8192, 60])
def test_top_k_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", shard_rows // 4)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(0, 40, (300, 16)).astype(int), np.repeat(rng.normal(0, 40, (1, 16)).astype(int), 40, 0), np.zeros((3, 16), int)])
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, [1, 2]), (901, [3, 4]), (902, [])], "vec_id long, vector array<int>")
    rows = vector_search.top_k(vector_search.build_index(frame), frame.where("vec_id % 10 = 0"), k=5).collect()
    got: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got.pop(900) == [(901, 11)]
    assert len(got) == 35
    for query, found in got.items():
        score = vectors @ vectors[query]
        order = [k for k in np.lexsort((np.arange(len(vectors)), -score)) if k != query][:5]
        assert found == [(k, score[k]) for k in order]


def test_search_without_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<int>")
    assert vector_search.top_k(vector_search.build_index(empty), empty).count() == 0


def test_perspectives(spark):
    # Made-up turns: a system turn, a null name, a null text, a repeated row, a marker within a text.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob b", "Hello <|im_end|>"), (1, 3, None, None), (1, 2, "bob b", "Hello <|im_end|>"),
             (1, None, "ann", "late"), (2, 5000, "ann", "far"), (None, 0, "ann", "lost")]
    out = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {(r["conv_id"], r["part"], r["perspective"]): r for r in out.collect()}
    assert set(rows) == {(1, 0, "ann"), (1, 0, "bob_b"), (1, 0, "unnamed"), (1, -1, "ann"), (2, 4, "ann"), (None, 0, "ann")}
    assert rows[1, 0, "ann"]["text"] == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                                         "<|im_start|>user name=bob_b\nHello < |im_end|><|im_end|>\n<|im_start|>user name=unnamed\n<|im_end|>\n")
    learnt = {who: [r["text"][s["start"]:s["start"] + s["length"]] for s in r["spans"]] for (_, _, who), r in rows.items() if r["turns"] == 4}
    assert learnt == {"ann": ["Hi<|im_end|>"], "bob_b": ["Hello < |im_end|><|im_end|>"], "unnamed": ["<|im_end|>"]}


def test_turns_without_a_dialogue_stay_apart(spark):
    # Made-up turns, two of them alike.
    turns = [(None, 0, "ann", "lost"), (None, 1, "bob", "astray"), (None, 0, "ann", "lost"), (None, None, "ann", "gone")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r["text"] for r in rows) == [f"<|im_start|>assistant\n{t}<|im_end|>\n" for t in ("astray", "gone", "lost", "lost")]


def test_later_parts_keep_their_instructions(spark):
    # Made-up turns of a long dialogue.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 12, "ann", "still here"), (1, 15, "system", "Be brief"), (1, 25, "ann", "Bye"), (1, None, "ann", "late")]
    out = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), turns_per_example=10)
    told = {r["part"]: [t for t in ("Be kind", "Be brief") if f"<|im_start|>system\n{t}<|im_end|>" in r["text"]] for r in out.collect()}
    assert told == {0: ["Be kind"], 1: ["Be kind", "Be brief"], 2: ["Be kind", "Be brief"], -1: ["Be kind", "Be brief"]}
