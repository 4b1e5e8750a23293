"""Document and call operators against direct Python walks of the same rows."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from fraudlake.operators import documents as ops
from fraudlake.plans import documents as plans
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def doc_rows(small):
    return pq.read_table(f"{small}/doc_analyses.parquet").to_pylist()


@pytest.fixture(scope="module")
def call_rows(small):
    return pq.read_table(f"{small}/call_results.parquet").to_pylist()


def py_text(blocks):
    return " ".join(b["Text"] for b in blocks or [] if b["BlockType"] == "LINE" and b["Text"] is not None)


def py_forms(blocks):
    out, pending = [], None
    for b in blocks or []:
        if b["BlockType"] != "KEY_VALUE_SET":
            continue
        types = b["EntityTypes"] or []
        if "KEY" in types:
            pending = b["Text"]
        elif "VALUE" in types:
            out.append((pending, b["Text"]))
            pending = None
    return out


def py_tables(blocks):
    def first_id(c):
        rel = c["Relationships"] or []
        return (rel[0]["Ids"] or [None])[0] if rel and rel[0]["Ids"] else None
    cells = [c for c in blocks or [] if c["BlockType"] == "CELL" and first_id(c) is not None]
    tables, current = [], []
    for t in blocks or []:
        if t["BlockType"] != "TABLE":
            continue
        row = [c["Text"] for c in cells if first_id(c) == t["Id"]]
        if row:
            current.append(row)
        elif current:
            tables.append(current)
            current = []
    if current:
        tables.append(current)
    return tables


def py_transcript(js):
    try:
        return json.loads(js)["results"]["transcripts"][0]["transcript"]
    except Exception:
        return None


def test_document_text(spark, small, doc_rows):
    got = plans.document_text(spark, small).toPandas()
    want = pd.DataFrame([(r["doc_id"], py_text(r["blocks"])) for r in doc_rows], columns=["doc_id", "text"])
    assert_same_rows(got, want)


def test_form_fields(spark, small, doc_rows):
    got = plans.form_fields(spark, small).toPandas()
    want = pd.DataFrame([(r["doc_id"], i, k, v) for r in doc_rows for i, (k, v) in enumerate(py_forms(r["blocks"]))],
                        columns=["doc_id", "field_index", "field_key", "field_value"])
    assert_same_rows(got, want)


def test_document_tables(spark, small, doc_rows):
    got = plans.document_tables(spark, small).toPandas()
    want = pd.DataFrame([(r["doc_id"], py_tables(r["blocks"])) for r in doc_rows], columns=["doc_id", "tables"])
    assert_same_rows(got, want)


def test_block_order_edge_cases(spark):
    # Made-up block lists covering the walk rules: repeated keys, a trailing key,
    # a lone value, cells of missing tables and a table without cells.
    def blk(i, t, text=None, ents=None, rel=None):
        return {"Id": i, "BlockType": t, "Text": text, "Confidence": 90.0, "EntityTypes": ents,
                "Relationships": None if rel is None else [{"Type": "CHILD", "Ids": rel}]}
    blocks = [blk("1", "KEY_VALUE_SET", "a", ["KEY"]), blk("2", "KEY_VALUE_SET", "b", ["KEY"]),
              blk("3", "KEY_VALUE_SET", "1", ["VALUE"]), blk("4", "KEY_VALUE_SET", "2", ["VALUE"]),
              blk("5", "KEY_VALUE_SET", "c", ["KEY"]), blk("t1", "TABLE"), blk("t2", "TABLE"), blk("t3", "TABLE"),
              blk("t4", "TABLE"), blk("c1", "CELL", "a", rel=["t1"]), blk("c2", "CELL", "b", rel=["t1"]),
              blk("c3", "CELL", "c", rel=["t2"]), blk("c4", "CELL", "d", rel=["t4"]),
              blk("c5", "CELL", "x", rel=["zz"]), blk("c6", "CELL", "y"), blk("l1", "LINE", "hello"),
              blk("w1", "WORD", "x"), blk("l2", "LINE", "world")]
    df = spark.createDataFrame([(1, blocks)],
                               "doc_id bigint, blocks array<struct<Id:string,BlockType:string,Text:string,"
                               "Confidence:double,EntityTypes:array<string>,Relationships:array<struct<Type:string,"
                               "Ids:array<string>>>>>")
    forms = [tuple(r) for r in ops.form_fields(df).select("field_key", "field_value").collect()]
    assert forms == [("b", "1"), (None, "2")]
    tables = ops.document_tables(df).first()["tables"]
    assert tables == [[["a", "b"], ["c"]], [["d"]]]
    assert ops.document_text(df).first()["text"] == "hello world"


def test_call_transcripts(spark, small, call_rows):
    got = plans.call_transcripts(spark, small).toPandas()
    want = pd.DataFrame([(r["call_id"], py_transcript(r["transcript_json"])) for r in call_rows],
                        columns=["call_id", "transcript"])
    assert_same_rows(got, want)


POS = set(ops.POSITIVE_WORDS)
NEG = set(ops.NEGATIVE_WORDS)


def py_tokens(text):
    return [t.lower() for t in re.findall(r"[^\W\d_]+", text)]


def test_text_sentiment(spark, small, call_rows):
    got = plans.text_sentiment(spark, small).toPandas()
    want = []
    for r in call_rows:
        t = py_transcript(r["transcript_json"])
        if t is None:
            continue
        toks = py_tokens(t)
        n = len(toks)
        p = sum(x in POS for x in toks) / n if n else 0.0
        q = sum(x in NEG for x in toks) / n if n else 0.0
        label = "POSITIVE" if p > q else "NEGATIVE" if q > p else "MIXED" if p > 0 else "NEUTRAL"
        want.append((r["call_id"], n, p, q, label))
    assert_same_rows(got, pd.DataFrame(want, columns=list(got.columns)))


ENTITY = re.compile("|".join(f"(?P<{k}>{v})" for k, v in ops.ENTITY_PATTERNS.items()))


def py_corpus(doc_rows, call_rows):
    out = [("document", r["doc_id"], py_text(r["blocks"])) for r in doc_rows]
    for r in call_rows:
        t = py_transcript(r["transcript_json"])
        if t is not None:
            out.append(("call", r["call_id"], t))
    return out


def test_text_entities(spark, small, doc_rows, call_rows):
    got = plans.text_entities(spark, small).toPandas()
    want = [(s, i, m.start(), m.lastgroup, m.group(0))
            for s, i, text in py_corpus(doc_rows, call_rows) for m in ENTITY.finditer(text)]
    assert len(want) > 0
    assert_same_rows(got, pd.DataFrame(want, columns=list(got.columns)))


def test_key_phrases(spark, small, doc_rows, call_rows):
    got = plans.key_phrases(spark, small).toPandas()
    texts = py_corpus(doc_rows, call_rows)
    n = len(texts)
    tfs = {}
    df = Counter()
    for s, i, text in texts:
        toks = py_tokens(text)
        c = Counter(f"{a} {b}" for a, b in zip(toks, toks[1:]))
        tfs[(s, i)] = c
        df.update(c.keys())
    want = []
    for (s, i), c in tfs.items():
        ranked = sorted(((tf * math.log(n / df[p]), p) for p, tf in c.items()), key=lambda x: (-x[0], x[1]))
        want += [(s, i, r + 1, p, sc) for r, (sc, p) in enumerate(ranked[:5])]
    assert_same_rows(got, pd.DataFrame(want, columns=list(got.columns)), tol=1e-9)


def test_validate_id_documents(spark, small, doc_rows):
    got = plans.validate_id_documents(spark, small).toPandas()
    want = []
    for r in doc_rows:
        if r["doc_type"] != "id_card":
            continue
        faces = r["faces"] or []
        issues = (["No text detected"] if not r["blocks"] else []) + (["No face detected"] if not faces else [])
        mean = sum((f["Confidence"] or 0.0) for f in faces) / max(1, len(faces))
        want.append((r["doc_id"], not issues, issues, ((r["pages"] or 0) + mean) / 2))
    assert_same_rows(got, pd.DataFrame(want, columns=list(got.columns)))


def test_masked_texts_match_plain_python(spark, small):
    texts = plans.corpus(spark, small)
    made_up = [("call", -1, "Pay 4000-1234 56789012 or 40001234567890123."), ("call", -2, "4000123456789012@mail.example.org"), ("call", -3, ""),
               ("call", -4, "4000 1234 5678 9012, 4000123456789012 Ärger")]  # made up for this test
    rows = texts.unionByName(spark.createDataFrame(made_up, texts.schema)).collect()
    want = {}
    for r in rows:
        text, cards = re.subn(ops.ENTITY_PATTERNS["CARD"], lambda m: re.sub("[0-9]", "X", m[0][:-4]) + m[0][-4:], r["text"])
        text, addresses = re.subn(ops.ENTITY_PATTERNS["EMAIL"], lambda m: "***" + m[0][m[0].index("@"):], text)
        want[r["source"], r["source_id"]] = (text, cards, addresses)
    got = ops.mask_card_data(spark.createDataFrame(rows, texts.schema)).collect()
    assert {(r["source"], r["source_id"]): (r["masked_text"], r["card_count"], r["email_count"]) for r in got} == want
    assert want["call", -2] == ("***@mail.example.org", 1, 1)
