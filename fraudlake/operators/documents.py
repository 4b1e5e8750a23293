"""Tables from extracted documents and call transcripts.

A document's blocks arrive as one array in reading order.  Text, forms, tables
and validation are computed inside that row with Spark's higher-order array
functions (``filter``, ``transform``, ``aggregate``), so they run in generated
JVM code and need no shuffle; the array order is the reading order, which a
shuffle would otherwise lose.  Corpus-level work (key phrases) and report
assembly shuffle on the phrase and document keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentiment lexicon: positive and negative words, English and Spanish.
POSITIVE_WORDS = ["great", "thanks", "happy", "resolved", "good", "excellent", "perfect",
                  "gracias", "excelente", "bien"]
NEGATIVE_WORDS = ["angry", "fraud", "stolen", "terrible", "wrong", "never", "bad",
                  "unauthorized", "robo", "mal"]

# Entity patterns, in the order they are tried at one position.
ENTITY_PATTERNS = {
    "EMAIL": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "CARD": r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![0-9])",
    "DATE": r"[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])",
    "AMOUNT": r"\$(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]{2})?",
}
ENTITY_REGEX = "|".join(f"(?:{p})" for p in ENTITY_PATTERNS.values())

# A card number in its parts, to keep what stands between them and the last four digits.
CARD_PARTS = r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}([ -]?)[0-9]{4}([ -]?[0-9]{4})(?![0-9])"
ADDRESS_PARTS = r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})"

LETTER_RUN = r"\p{L}+"

TRANSCRIPT_SCHEMA = "struct<results: struct<transcripts: array<struct<transcript: string>>>, status: string>"


def line_text(blocks: Column) -> Column:
    """LINE block texts joined with one space in reading order ('' when none)."""
    lines = F.filter(blocks, lambda b: (b["BlockType"] == "LINE") & b["Text"].isNotNull())
    return F.coalesce(F.array_join(F.transform(lines, lambda b: b["Text"]), " "), F.lit(""))


def document_text(docs: DataFrame) -> DataFrame:
    """Plain text of each document: its LINE blocks in reading order."""
    return docs.select("doc_id", line_text(F.col("blocks")).alias("text"))


def _has(arr: Column, value: str) -> Column:
    return F.coalesce(F.array_contains(arr, value), F.lit(False))


def form_pairs(blocks: Column) -> Column:
    """Key-value pairs of a document: each VALUE takes the last KEY since the
    previous VALUE (NULL when none); a trailing KEY is dropped."""
    kvs = F.filter(blocks, lambda b: b["BlockType"] == "KEY_VALUE_SET")
    empty = F.array().cast("array<struct<key:string,value:string>>")
    start = F.struct(F.lit(None).cast("string").alias("pending"), empty.alias("pairs"))

    def step(acc, b):
        is_key = _has(b["EntityTypes"], "KEY")
        is_value = _has(b["EntityTypes"], "VALUE") & ~is_key
        pair = F.struct(acc["pending"].alias("key"), b["Text"].alias("value"))
        return (F.when(is_key, F.struct(b["Text"].alias("pending"), acc["pairs"].alias("pairs")))
                .when(is_value, F.struct(F.lit(None).cast("string").alias("pending"),
                                         F.array_append(acc["pairs"], pair).alias("pairs")))
                .otherwise(acc))

    return F.aggregate(kvs, start, step, lambda acc: acc["pairs"])


def form_fields(docs: DataFrame) -> DataFrame:
    """One row per form value: doc_id, 0-based field index, key and value."""
    return (docs.select("doc_id", F.posexplode(form_pairs(F.col("blocks"))).alias("field_index", "pair"))
            .select("doc_id", F.col("field_index").cast("int"), F.col("pair.key").alias("field_key"),
                    F.col("pair.value").alias("field_value")))


def document_table_lists(blocks: Column) -> Column:
    """Tables of a document as lists of rows of cell texts.

    A CELL belongs to the TABLE named by the first id of its first
    relationship.  Each TABLE block with cells is one row; a TABLE block with
    no cells closes the current table.
    """
    cells = F.filter(blocks, lambda b: (b["BlockType"] == "CELL")
                     & F.get(F.get(b["Relationships"], 0)["Ids"], 0).isNotNull())
    tables = F.filter(blocks, lambda b: b["BlockType"] == "TABLE")
    rows = F.transform(tables, lambda t: F.transform(
        F.filter(cells, lambda c: F.get(F.get(c["Relationships"], 0)["Ids"], 0) == t["Id"]),
        lambda c: c["Text"]))
    empty_row_list = F.array().cast("array<array<string>>")
    start = F.struct(F.array().cast("array<array<array<string>>>").alias("done"), empty_row_list.alias("open"))

    def step(acc, row):
        return (F.when(F.size(row) > 0, F.struct(acc["done"].alias("done"),
                                                 F.array_append(acc["open"], row).alias("open")))
                .when(F.size(acc["open"]) > 0, F.struct(F.array_append(acc["done"], acc["open"]).alias("done"),
                                                        empty_row_list.alias("open")))
                .otherwise(acc))

    def finish(acc):
        return F.when(F.size(acc["open"]) > 0, F.array_append(acc["done"], acc["open"])).otherwise(acc["done"])

    return F.aggregate(rows, start, step, finish)


def document_tables(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(document_table_lists(F.col("blocks")),
                                            F.array().cast("array<array<array<string>>>")).alias("tables"))


def _faces(c: str = "faces") -> Column:
    return F.coalesce(F.col(c), F.array().cast("array<struct<Confidence:double>>"))


def id_document_summary(docs: DataFrame) -> DataFrame:
    """Block, page and face counts, face confidences and size of identity documents."""
    ids = docs.where(F.col("doc_type") == "id_card")
    return ids.select("doc_id", "doc_key", F.size(F.coalesce("blocks", F.array())).cast("int").alias("block_count"),
                      F.coalesce("pages", F.lit(0)).cast("int").alias("page_count"),
                      F.size(_faces()).cast("int").alias("face_count"),
                      F.transform(_faces(), lambda f: f["Confidence"]).alias("face_confidences"),
                      "size_bytes")


def validate_id_documents(docs: DataFrame) -> DataFrame:
    """Identity documents need text and a face; issues and a confidence score
    (page count + mean face confidence) / 2, the mean being 0 with no face."""
    ids = docs.where(F.col("doc_type") == "id_card")
    faces = _faces()
    no_text = F.size(F.coalesce("blocks", F.array())) == 0
    no_face = F.size(faces) == 0
    issues = F.array_compact(F.array(F.when(no_text, F.lit("No text detected")),
                                     F.when(no_face, F.lit("No face detected"))))
    total = F.aggregate(faces, F.lit(0.0), lambda acc, f: acc + F.coalesce(f["Confidence"], F.lit(0.0)))
    mean = total / F.greatest(F.lit(1), F.size(faces))
    score = (F.coalesce("pages", F.lit(0)).cast("double") + mean) / 2
    return ids.select("doc_id", (F.size(issues) == 0).alias("is_valid"), issues.alias("issues"),
                      score.alias("confidence_score"))


def call_transcripts(calls: DataFrame) -> DataFrame:
    """The first transcript of each transcription result (NULL when the JSON
    is missing, unreadable or has none)."""
    parsed = F.from_json("transcript_json", TRANSCRIPT_SCHEMA)
    first = F.get(parsed["results"]["transcripts"], 0)["transcript"]
    return calls.select("call_id", first.alias("transcript"))


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTER_RUN), 0), lambda t: F.lower(t))


def sentiment(text: Column) -> Column:
    """Struct of token_count, positive_score, negative_score and sentiment."""
    toks = tokens(text)
    n = F.size(toks)
    pos = F.size(F.filter(toks, lambda t: t.isin(*POSITIVE_WORDS)))
    neg = F.size(F.filter(toks, lambda t: t.isin(*NEGATIVE_WORDS)))
    ps = F.when(n > 0, pos / n).otherwise(F.lit(0.0))
    ns = F.when(n > 0, neg / n).otherwise(F.lit(0.0))
    label = (F.when(ps > ns, "POSITIVE").when(ns > ps, "NEGATIVE").when(ps > 0, "MIXED").otherwise("NEUTRAL"))
    return F.struct(n.cast("long").alias("token_count"), ps.alias("positive_score"),
                    ns.alias("negative_score"), label.alias("sentiment"))


def text_sentiment(transcripts: DataFrame) -> DataFrame:
    s = transcripts.where(F.col("transcript").isNotNull()).select("call_id", sentiment(F.col("transcript")).alias("s"))
    return s.select("call_id", "s.*")


def entity_mentions(text: Column) -> Column:
    """Array of (position, entity_type, mention) for all mentions in a text.

    ``regexp_extract_all`` gives the matches and ``split`` on the same pattern
    gives the text between them, both from one left-to-right scan, so each
    match's character offset is the total length of everything before it.
    """
    matches = F.regexp_extract_all(text, F.lit(ENTITY_REGEX), 0)
    gaps = F.split(text, ENTITY_REGEX, -1)
    n = F.size(matches)
    start = F.struct(F.array().cast("array<int>").alias("pos"), F.lit(0).alias("off"))

    def step(acc, i):
        p = acc["off"] + F.length(F.get(gaps, i))
        return F.struct(F.array_append(acc["pos"], p).alias("pos"),
                        (p + F.length(F.get(matches, i))).alias("off"))

    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    positions = F.aggregate(idx, start, step, lambda acc: acc["pos"])

    def kind(m: Column) -> Column:
        out = F.lit(None).cast("string")
        for name, pat in reversed(list(ENTITY_PATTERNS.items())):
            out = F.when(m.rlike(f"^(?:{pat})$"), F.lit(name)).otherwise(out)
        return out

    return F.zip_with(positions, matches, lambda p, m: F.struct(
        p.alias("position"), kind(m).alias("entity_type"), m.alias("mention")))


def text_entities(texts: DataFrame) -> DataFrame:
    """One row per mention: source, source_id, position, entity_type, mention.
    ``texts`` has source, source_id and text."""
    return (texts.select("source", "source_id", F.explode(entity_mentions(F.col("text"))).alias("m"))
            .select("source", "source_id", F.col("m.position").cast("int").alias("position"),
                    F.col("m.entity_type").alias("entity_type"), F.col("m.mention").alias("mention")))


def mask_card_data(texts: DataFrame) -> DataFrame:
    """Texts that are safe to share: card numbers show only their last four
    digits, then e-mail addresses only what follows their name.

    ``texts`` has source, source_id and text; every text gets a row with the
    number of cards and addresses masked in it."""
    cards = texts.select("source", "source_id", F.regexp_count("text", F.lit(CARD_PARTS)).cast("long").alias("card_count"),
                         F.regexp_replace("text", CARD_PARTS, "XXXX$1XXXX$2XXXX$3").alias("text"))
    return cards.select("source", "source_id", F.regexp_replace("text", ADDRESS_PARTS, "***$1").alias("masked_text"), "card_count",
                        F.regexp_count("text", F.lit(ADDRESS_PARTS)).cast("long").alias("email_count"))


def key_phrases(texts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` word pairs of each text by tf * ln(N / df) over the corpus,
    ties by phrase.  Term and document frequencies are two aggregations
    joined on the phrase, without a broadcast, as phrases grow with the corpus;
    ranking is per text."""
    toks = tokens(F.col("text"))
    with_pairs = texts.select("source", "source_id", toks.alias("t")).select(
        "source", "source_id",
        F.when(F.size("t") > 1, F.zip_with(F.slice("t", 1, F.size("t") - 1), F.slice("t", 2, F.size("t")),
                                           lambda a, b: F.concat_ws(" ", a, b)))
        .otherwise(F.array().cast("array<string>")).alias("p"))
    n_texts = texts.agg(F.count(F.lit(1))).scalar()
    tf = (with_pairs.select("source", "source_id", F.explode("p").alias("phrase"))
          .groupBy("source", "source_id", "phrase").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("phrase").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df.hint("merge"), "phrase").withColumn("score", F.col("tf") * F.log(n_texts / F.col("df")))
    w = Window.partitionBy("source", "source_id").orderBy(F.desc("score"), F.asc("phrase"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("source", "source_id", F.col("rank").cast("int"), "phrase", "score"))
