"""Search for secrets in text, with a random forest against false positives.

Any long token with a digit, or a value given to a name, is a candidate; after
the name of a credential, so is every value of eight characters or more.  A
random forest judges each by its length, the transitions between kinds of
characters, how much of it dictionary words cover, the path of its document and
the neighbouring words.  The forest is trained by Spark on labelled findings;
its trees are small, so they are sent to the executors and findings are judged
in the same pass over the text that finds them.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.session import run_dir

TOKEN = re.compile(r"\S{12,}")
VALUE = re.compile(r"[A-Za-z0-9+/_.@%$!#*~-]{8,}={0,2}")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\W\d_]{2,}")
REACH = 40           # characters of context on either side
MASK = "[secret]"
FINDING = "start long, length long, value string, before string, after string, path string"
PATH_SLOTS, WORD_SLOTS = 8, 32
# Names that announce a credential, and the shape of an issued access key id.
CREDENTIAL_NAMES = r"(?i)(password|passwd|secret|token|api_?key)\W*$"
# Such a name, or one that begins so, with the sign that gives it a value.
GIVEN = r"(?i)(?:password|passwd|secret|token|api[_-]?key)(?:[_-]\w+)?[\"']?\s*(?::=|=>|[:=])\s*"
NAMED = re.compile(GIVEN + r"""(?:"([^"\n]{8,})"|'([^'\n]{8,})'|["']?([^\s"',;<>]{8,}))""")
ACCESS_KEY = r"^AKIA[0-9A-Z]{16}$"
GIVEN_BEFORE = re.compile(GIVEN + "[\"']?$")


def candidates(text: str | None) -> list[tuple[int, int]]:
    """Start and end of every value that could be a secret."""
    text = text or ""
    named = [m.span(m.lastindex) for m in NAMED.finditer(text)]
    found, after = [], 0
    for token in TOKEN.finditer(text):
        if not DIGIT.search(token[0]) and "=" not in token[0]:
            continue
        for value in VALUE.finditer(text, token.start(), token.end()):
            if DIGIT.search(value[0]) or text[value.start() - 1:value.start()] in ("=", ":", '"', "'"):
                while after < len(named) and named[after][1] <= value.start():
                    after += 1
                if after == len(named) or value.end() <= named[after][0]:  # else it is part of a named value
                    found.append(value.span())
    return sorted(found + named)


def _row(text: str, path: str | None, a: int, b: int) -> tuple:
    return a, b - a, text[a:b], text[max(0, a - REACH):a], text[b:b + REACH], path


def findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """All candidates in ``docs`` (``doc_id``, ``text`` and a path column)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *_row(t, p, a, b)) for i, t, p in zip(batch["doc_id"], batch["text"], batch["path"])
                    for a, b in candidates(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "value", "before", "after", "path"])

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col(path).cast("string").alias("path"))  # as text, ids stay exact in pandas
    return rows.mapInPandas(run, f"doc_id string, {FINDING}").withColumn("doc_id", F.col("doc_id").cast("long"))


def with_evident_labels(found: DataFrame) -> DataFrame:
    """Label findings whose nature is evident, for use where no reviewed labels
    exist: issued access keys and random values given to a credential's name
    are secrets (1); mail addresses, plain numbers and values without a digit
    are not (0), unless they are given to such a name.  Others are left out."""
    value = F.col("value")
    named = F.col("before").rlike(CREDENTIAL_NAMES)
    secret = value.rlike(ACCESS_KEY) | (named & value.rlike("^[0-9A-Za-z+/_-]{16,}=*$") & value.rlike("[0-9]"))
    given = named | F.col("before").rlike(GIVEN_BEFORE.pattern)
    plain = ~given & (value.contains("@") | value.rlike("^[0-9 .+/_-]+$") | ~value.rlike("[0-9]"))
    return found.withColumn("label", F.when(secret, 1).when(plain, 0)).where(F.col("label").isNotNull())


_KIND = np.full(256, 3, dtype=np.int64)     # upper case, lower case, digit, other
_KIND[65:91], _KIND[97:123], _KIND[48:58] = 0, 1, 2


def features(found: pd.DataFrame, dictionary: frozenset[str]) -> np.ndarray:
    """One row of numbers per finding, in the order the module names them."""
    out = np.zeros((len(found), 2 + 16 + PATH_SLOTS + WORD_SLOTS))
    for row, (value, before, after, path) in zip(out, zip(found["value"], found["before"], found["after"], found["path"])):
        kinds = _KIND[np.frombuffer(value.encode("utf-8", "replace"), dtype=np.uint8)]
        row[0] = len(value)
        row[1] = sum(len(w) for w in WORD.findall(value) if len(w) > 2 and w.lower() in dictionary) / len(value)
        row[2:18] = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / max(len(kinds) - 1, 1)
        row[18 + zlib.crc32((path or "").encode("utf-8", "replace")) % PATH_SLOTS] = 1
        for word in WORD.findall(before)[-2:] + WORD.findall(after)[:1]:
            row[18 + PATH_SLOTS + zlib.crc32(word.lower().encode()) % WORD_SLOTS] += 1
    return out


@dataclass
class Forest:
    """The trees as arrays: node -> feature (-1: leaf), threshold, children, share of secrets."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray
    dictionary: frozenset[str]

    def probability(self, found: pd.DataFrame) -> np.ndarray:
        """Mean share of secrets over the trees."""
        rows = features(found, self.dictionary)
        total = np.zeros(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            while (inner := np.flatnonzero(self.feature[node] >= 0)).size:
                at = node[inner]
                node[inner] = np.where(rows[inner, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.share[node]
        return total / max(len(self.roots), 1)


# What people write after a credential's name when they give none.
PLAIN_WORDS = ("required changed forgotten missing ingredients expired incorrect protected recovery manager optional disabled "
               "unchanged rejected accepted encrypted generator management strength updated sharing santa service admirer").split()
GIVERS = ("password = ", "password: ", "Password: ", "secret = ", "secret: ", "api_key=", "token: ", "passwd=", "token = ", 'password = "', 'secret: "')


def made_up_findings(words: list[str], paths: list[str | None], n: int = 250, seed: int = 3) -> list[tuple]:
    """``n`` examples each of four kinds of value after a credential's name, with
    their label: passphrases, random letters, short mixed passwords (all 1), and
    ordinary words (0).  ``words`` of the corpus are their parts and neighbours."""
    rng = random.Random(seed)
    words = words + PLAIN_WORDS
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def long_word() -> str:
        return next((w for w in rng.choices(words, k=50) if len(w) >= 8), "required")

    def phrase() -> str:
        sign = rng.choice(["-", "_", ".", "", " "])
        return sign.join(rng.choices(words, k=rng.randint(3, 5))).ljust(14, "x")

    kinds = [(phrase, 1), (lambda: "".join(rng.choices(letters, k=rng.randint(10, 24))), 1),
             (lambda: "".join(rng.choices(letters + "0123456789" * 3 + "!$%*", k=rng.randint(8, 13))), 1),
             (lambda: rng.choice([str.lower, str.lower, str.capitalize])(long_word()) + rng.choice(["", "", ".", ","]), 0)]
    return [(make(), " ".join(rng.choices(words, k=3)) + " " + rng.choice(GIVERS), " " + " ".join(rng.choices(words, k=3)), rng.choice(paths), label)
            for make, label in kinds for _ in range(n)]


def train(labelled: DataFrame, trees: int = 30, depth: int = 8, most_rows: int = 20_000) -> Forest | None:
    """Fit on ``labelled`` findings (``value``, ``before``, ``after``, ``path``,
    ``label`` 0 or 1).

    The fit uses at most about ``most_rows`` of them, chosen by a hash.  Words
    met at least twice beside these findings are the dictionary.  Where no
    label tells of a credential's value without a digit, made-up examples do.
    Returns None when there are no labelled findings."""
    spark, scale = labelled.sparkSession, 1_000_000
    labelled = labelled.select("value", "before", "after", "path", "label").checkpoint()
    plain = F.col("before").rlike(GIVEN_BEFORE.pattern) & ~F.col("value").rlike("[0-9]")
    n, n_plain = labelled.select(F.count("*"), F.count_if(plain)).first()
    if not n:
        return None
    part = F.pmod(F.xxhash64("value", "before", "after"), F.lit(scale)) < min(scale, -(-most_rows * scale // n))
    sample = labelled.where(part)
    beside = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\p{L}{3,}"), 0)).alias("word")
    words = frozenset(r["word"] for r in sample.select(beside).groupBy("word").count().where("count > 1").select("word").collect())

    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(features(batch, words)), "label": batch["label"].astype("float64")})

    if not n_plain:
        paths = [r["path"] for r in sample.select("path").distinct().limit(100).collect()]
        made_up = made_up_findings(sorted(words), paths or [None])
        sample = sample.unionByName(spark.createDataFrame(made_up, "value string, before string, after string, path string, label int"))
    rows = sample.mapInPandas(numbers, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17, minInstancesPerNode=2).fit(rows)
    folder = run_dir(spark, "secret-forest")
    model.save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.impurityStats",
        "nodeData.split.featureIndex", F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"))
    nodes = nodes.toPandas().sort_values(["treeID", "id"], ignore_index=True)
    roots = np.flatnonzero(nodes["id"] == 0)
    base = roots[np.searchsorted(roots, np.arange(len(nodes)), side="right") - 1]
    stats = np.stack(nodes["impurityStats"]).astype(float)
    share = stats[:, 1] / stats.sum(axis=1) if stats.shape[1] > 1 else np.zeros(len(nodes))
    return Forest(roots, nodes["featureIndex"].to_numpy(), nodes["threshold"].fillna(0).to_numpy(),
                  nodes["leftChild"].to_numpy() + base, nodes["rightChild"].to_numpy() + base, share, words)


def scan(docs: DataFrame, forest: Forest | None, path: str = "source") -> DataFrame:
    """Every candidate of ``docs`` with the ``probability`` that it is a
    secret.  Null and empty texts have none.  Without a forest nothing has been
    ruled out, and every candidate has probability 1."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(probability=shared.value.probability(batch) if shared.value else 1.0)

    found = findings(docs, path).withColumn("doc_id", F.col("doc_id").cast("string"))
    return found.mapInPandas(judge, f"doc_id string, {FINDING}, probability double").withColumn("doc_id", F.col("doc_id").cast("long"))


def redacted(docs: DataFrame, forest: Forest | None, path: str = "source", threshold: float = 0.5) -> Column:
    """The text of ``docs`` with every secret replaced by ``[secret]``; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("string")
    def clean(texts: pd.Series, paths: pd.Series) -> pd.Series:
        spans = [(i, *_row(t, p, a, b)) for i, (t, p) in enumerate(zip(texts, paths)) for a, b in candidates(t)]
        if not spans:
            return texts
        found = pd.DataFrame(spans, columns=["row", "start", "length", "value", "before", "after", "path"])
        if shared.value:
            found = found[shared.value.probability(found) >= threshold]
        out = list(texts)
        for row, start, length in zip(found["row"][::-1], found["start"][::-1], found["length"][::-1]):
            out[row] = out[row][:start] + MASK + out[row][start + length:]
        return pd.Series(out, dtype=object)

    return clean(F.col("text"), F.col(path).cast("string"))
