"""Removing lines that repeat an earlier line, exactly or with one word changed.

Lines within one edit (a word replaced, added or left out) share a variant: the text
with that word deleted.  Writing out every variant of every line would multiply the
corpus, so lines first have to share their first or their last half with another
line, which one edit always leaves intact; only those lines emit all their variants.
Equal variants are joined through their earliest line, and the edit distance of each
pair is verified on the words.

Defined results: exact repeats of every line that has a word go; a changed word is only
allowed for between lines of five words or more; whitespace between words is ignored; a
line goes if any earlier line (by ``doc_id``, then position) is within the bound, even one
that goes itself; null texts stay null, empty ones empty; repeated
``doc_id`` rows are treated as one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import bound, small_or_shuffled, stored

MIN_WORDS = 5


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (position), ``words`` (joined by one space) and ``n``."""
    # Most texts have single spaces only; the others take the slower pattern.
    uneven = reduce(lambda a, b: a | b, (F.contains("text", F.lit(x)) for x in ("  ", "\t", "\r", "\x0b", "\x0c")))
    text = F.when(uneven, F.regexp_replace("text", r"[\x20\x09\x0B-\x0D]+", " ")).otherwise(F.col("text"))
    rows = docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line", "raw")).select(
        "doc_id", "line", F.btrim("raw").alias("words"))
    spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit("")))
    return rows.withColumn("n", spaces + 1)


def _halves(words: Column, n: Column) -> Column:
    """Hashes of the first and the last half; one edit leaves one of them intact.
    Both roundings of the half are used, as the edited line may be one word longer."""
    short, long = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    first = lambda k: F.xxhash64(F.call_function("substring_index", words, F.lit(" "), k), F.lit(1))
    last = lambda k: F.xxhash64(F.call_function("substring_index", words, F.lit(" "), -k), F.lit(2))
    return F.when(short == long, F.array(first(short), last(short))).otherwise(
        F.array(first(short), last(short), first(long), last(long)))


def _variants(lines: DataFrame) -> DataFrame:
    """Every line (``no``, ``words``) without one of its words, and whole: ``no``, ``key``, ``whole``.

    Hashes of words and places are folded from the left and the right, so each variant
    costs one step whatever the line's length."""
    word = lines.select("no", F.posexplode(F.split("words", " ")).alias("i", "word")).select(
        "no", "i", F.xxhash64("word", "i").alias("a"), F.xxhash64("word", F.col("i") - 1).alias("b"))
    along = Window.partitionBy("no").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("no")
    folded = word.select("no", "i", F.expr("bit_xor(a)").over(along).bitwiseXOR(F.col("a")).alias("left"),
                         F.expr("bit_xor(b)").over(along).bitwiseXOR(F.expr("bit_xor(b)").over(total)).alias("right"),
                         F.expr("bit_xor(a)").over(total).alias("all"))
    cut = F.col("left").bitwiseXOR(F.col("right"))
    keys = F.array(
        F.struct(F.xxhash64(cut, "i").alias("key"), F.lit(False).alias("whole")),
        F.struct(cut.alias("key"), F.lit(False).alias("whole")),
        F.when(F.col("i") == 0, F.struct(F.col("all").alias("key"), F.lit(True).alias("whole"))))
    return folded.select("no", F.explode(F.array_compact(keys)).alias("k")).select("no", "k.key", "k.whole")


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one word."""

    def same(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs == 0, F.least(F.size(x), F.size(y))).otherwise(differs - 1)

    return same(a, b) + same(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _edited(texts: DataFrame) -> DataFrame:
    """``no`` of the lines that are one edit from a line with a smaller ``no``."""
    variants = stored(_variants(texts), "line-variants")
    # The earliest whole line and the earliest line with a deletion stand for each key.
    firsts = variants.groupBy("key").agg(
        F.min("no").alias("low"), F.max("no").alias("high"), F.min(F.when(F.col("whole"), F.col("no"))).alias("w"),
        F.min(F.when(~F.col("whole"), F.col("no"))).alias("d")).where("low < high").select("key", "w", "d")
    met = F.array("w", F.when(F.col("whole") | F.col("w").isNull(), F.col("d")))
    pairs = variants.join(firsts, "key").select("no", F.explode(met).alias("earlier")).where("earlier < no").distinct()
    split = texts.select("no", F.split("words", " ").alias("words"))
    old = split.select(F.col("no").alias("earlier"), F.col("words").alias("old"))
    return pairs.join(split, "no").join(old, "earlier").where(_within_one_edit(F.col("words"), F.col("old"))).select("no").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``line`` of every line to remove.  Lines under ``min_words`` have to
    be equal."""
    lines = _lines(docs.select("doc_id", "text")).where("words <> ''")
    # Two 64-bit hashes name a line, so that no two of very many lines are taken for one.
    name = ["x", "y"]
    hashed = stored(lines.select(
        F.xxhash64("words").alias("x"), F.xxhash64("words", F.lit(7)).alias("y"), "doc_id", "line",
        F.when(F.col("n") >= min_words, _halves(F.col("words"), F.col("n"))).alias("halves")), "line-hashes")
    halves = hashed.select("x", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("x").alias("low"), F.max("x").alias("high")).where("low <> high").select("half")
    close = halves.join(shared, "half").select("x").distinct().withColumn("close", F.lit(True))
    copied = hashed.groupBy(*name).count()
    marked = stored(copied.join(close, "x", "left").where("count > 1 or close").select(
        *name, F.coalesce("close", F.lit(False)).alias("close")), "candidate-lines")
    places = hashed.select(*name, "doc_id", "line").join(small_or_shuffled(marked), name)
    firsts = places.groupBy(*name, "close").agg(F.min(F.struct("doc_id", "line")).alias("at"))
    # Numbers that follow the order of the corpus: sorted by range, then counted on.
    numbered = stored(firsts.select(*name, "close", "at.doc_id", "at.line").repartitionByRange("doc_id", "line").sortWithinPartitions(
        "doc_id", "line").withColumn("no", F.monotonically_increasing_id()), "first-lines")
    texts = stored(lines.select("doc_id", "line", "words").join(
        small_or_shuffled(numbered.where("close").select("doc_id", "line", "no")), ["doc_id", "line"]).select("no", "words"), "close-lines")
    edited = _edited(texts).withColumn("edited", F.lit(True))
    fate = stored(numbered.join(edited, "no", "left").select(
        *name, F.struct("doc_id", "line").alias("at"), F.coalesce("edited", F.lit(False)).alias("edited")), "line-verdicts")
    return places.drop("close").join(small_or_shuffled(fate), name).where(
        F.col("edited") | (F.struct("doc_id", "line") > F.col("at"))).select("doc_id", "line").distinct()


def _without(lines: Column, removed: Column) -> Column:
    """``lines`` without the positions in the sorted array ``removed``."""
    before = lambda i: F.coalesce(F.get(removed, i - 1), F.lit(-1))
    parts = F.transform(removed, lambda at, i: F.slice(lines, before(i) + 2, at - before(i) - 1))
    return F.concat(F.flatten(parts), F.slice(lines, F.array_max(removed) + 2, F.size(lines)))


def dedup(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and ``removed_lines``, their number."""
    lines = stored(repeated_lines(docs, min_words), "removed-lines")
    by_doc = lines.groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("_removed"))
    if lines.count() <= 1_000_000:
        by_doc = F.broadcast(by_doc)
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
        F.array_join(bound(F.split("text", "\n"), lambda x: _without(x, F.col("_removed"))), "\n"))
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "removed_lines"]
    return docs.drop("removed_lines").join(by_doc, "doc_id", "left").select(
        *columns, F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"))
