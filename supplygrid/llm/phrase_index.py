"""Finding benchmark passages in a corpus with a positional inverted index.

Every word of the corpus that also stands in the benchmark is stored with its document
and position.  For each phrase (ten consecutive words of an item) the rarest word is
looked up first; its positions, shifted by the word's place in the item, are the only
places where the item is then compared with the other lists.

Defined results: null and empty texts have no words; items without words match nothing;
repeated items count once by ``item_id``; items with a null id mark words but are not
listed; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import bound, lower_ascii, small_or_shuffled, stored

PHRASE_WORDS = 10
_BREAKS = "".join(map(chr, range(128)))
_BREAKS = "".join(c for c in _BREAKS if not (c.isdigit() or c.islower()))


def _end() -> Column:
    """Stands after the last word of every document, so the index also knows its length."""
    return F.xxhash64(F.lit(""))


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    trimmed = F.btrim(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(_BREAKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def item_words(items: DataFrame) -> DataFrame:
    """``item``, ``item_id``, ``place``, ``term`` and ``n`` (the item's words) of each benchmark word."""
    texts = items.select("item_id", words(F.col("text")).alias("w")).distinct()
    return texts.select(F.xxhash64("item_id", "w").alias("item"), "item_id", F.size("w").alias("n"),
                        F.posexplode("w").alias("place", "word")).withColumn("term", F.xxhash64("word")).drop("word")


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``term``, ``doc_id``, ``pos`` of every corpus word in ``vocabulary``
    (column ``term``), and the end mark of every document."""
    ended = F.concat(words(F.col("text")), F.array(F.lit("")))
    tokens = docs.select("doc_id", F.posexplode(ended).alias("pos", "word")).select(
        "doc_id", "pos", F.xxhash64("word").alias("term"))
    terms = stored(vocabulary.select("term").union(vocabulary.sparkSession.range(1).select(_end())).distinct(), "index-terms")
    return stored(tokens.join(small_or_shuffled(terms), "term").select("term", "doc_id", "pos"), "phrase-index")


def find_phrases(index: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, slop: int = 0) -> DataFrame:
    """Occurrences of item phrases: ``doc_id``, ``item_id``, ``starts`` (positions of the
    phrases in the document) and ``n`` (their length).

    ``items`` is the result of ``item_words``.  With ``slop`` 0 phrases match exactly;
    otherwise each word may stand up to ``slop`` positions from its place.
    """
    known = items.join(small_or_shuffled(stored(index.groupBy("term").count(), "term-counts")), "term", "left")
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, phrase_words - 1)
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "term")).over(ahead)
    anchors = stored(
        known.withColumn("r", rarest).where((F.col("place") == 0) | (F.col("place") <= F.col("n") - phrase_words))
        .where("r.count > 0").select("item", F.col("r.place").alias("place"), F.col("r.term").alias("term")).distinct(),
        "phrase-anchors")
    places = stored(
        index.join(small_or_shuffled(anchors), "term")
        .select("doc_id", "item", (F.col("pos") - F.col("place")).alias("shift")).distinct(), "phrase-places")
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    expected = places.join(small_or_shuffled(items), "item").select(
        "doc_id", "item", "item_id", "n", "shift", "place", "term", shifts.alias("off")).withColumn(
        "pos", F.col("shift") + F.col("place") + F.col("off"))
    touched = small_or_shuffled(stored(places.select("doc_id").distinct(), "phrase-documents"))
    found = index.join(touched, "doc_id", "left_semi").join(expected, ["doc_id", "pos", "term"]).groupBy(
        "doc_id", "item", "item_id", "n", "shift").agg(F.sort_array(F.collect_set("place")).alias("places"))
    length = F.least(F.lit(phrase_words), F.col("n"))
    whole = F.filter("places", lambda p, i: F.get(F.col("places"), i + length - 1) == p + length - 1)
    return found.select("doc_id", "item_id", length.alias("n"), F.transform(whole, lambda p: p + F.col("shift")).alias("starts")
                        ).where(F.size("starts") > 0)


def _covered(spans: Column) -> Column:
    """Positions inside any of the sorted ``spans`` (start, length)."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["n"]
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["total"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], span["start"]))).alias("total"))

    return F.aggregate(spans, state, add, lambda seen: seen["total"])


def contamination(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, slop: int = 0) -> DataFrame:
    """One row per document: its words, how many of them lie in phrases of benchmark
    items, and those items."""
    listed = stored(item_words(items), "benchmark-words")
    index = build_index(docs, listed)
    hits = find_phrases(index, listed, phrase_words, slop).groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list(F.transform("starts", lambda s: F.struct(
            s.alias("start"), F.col("n").alias("n")))))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hits = stored(hits.select("doc_id", _covered(F.col("spans")).alias("n_hit"), "items"), "contaminated-documents")
    lengths = index.where(F.col("term") == _end()).select("doc_id", F.col("pos").cast("long").alias("n_words"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return lengths.join(small_or_shuffled(hits), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), items_found.alias("items"))


def clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark phrase, with all their columns."""
    hit = stored(contamination(docs, items).where("n_hit > 0").select("doc_id"), "contaminated-ids")
    return docs.join(small_or_shuffled(hit), "doc_id", "left_anti").select(*docs.columns)
