"""Benchmark passages in training documents, by a positional inverted index.

A match is any run of ten consecutive words that a benchmark item and a
document share (a shorter item must occur whole).  For each run of ten words
of an item, its rarest word in the corpus is the anchor.  The index stores
every place of the anchors in the documents with the words around it.  Lists
of the same anchor are joined, shifted so that the places lie on each other,
and the words around are compared outwards from it.  Common words are
therefore never looked up by themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import SEPARATOR_PATTERN
from salesmart.session import materialize

RUN = 10
# So many different words that stand near an anchor in both texts, in any order, are a proximity match.
NEAR_WORDS = 8
# The filter of wanted words has a fixed size: so many 64-bit numbers.
FILTER_NUMBERS = 1 << 14


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; other letters keep their case."""
    plain = F.char_length(word) == F.octet_length(word)
    return F.when(plain, F.lower(word)).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def text_parts(text: Column) -> Column:
    """Words in their own letter case, with an empty part before and after separators at the ends."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATOR_PATTERN)


def _leading(parts: Column) -> Column:
    return (F.get(parts, F.lit(0)) == "").cast("int")


def count_parts(parts: Column) -> Column:
    """Number of words among the parts of a text."""
    size = F.size(parts)
    return size - _leading(parts) - ((size > 1) & (F.get(parts, size - 1) == "")).cast("int")


def word_filter(words: DataFrame) -> DataFrame:
    """One row with an array of bits, in which the bit of each of ``words`` (word) is set.

    Its size is fixed, so it can be sent to every task.  Other words may share
    a bit; they are told apart by the joins that follow.
    """
    place = words.select(F.xxhash64("word").alias("hash")).select(
        F.expr(f"pmod(shiftright(hash, 6), {FILTER_NUMBERS})").alias("id"),
        F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    numbers = words.sparkSession.range(FILTER_NUMBERS).join(place.groupBy("id").agg(F.bit_or("bit").alias("bits")), "id", "left")
    pairs = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return numbers.agg(F.transform(pairs, lambda p: p["bits"]).alias("bits"))


def may_be_wanted(word: Column, bits: Column) -> Column:
    number = F.get(bits, F.pmod(F.shiftright(F.xxhash64(word), 6), F.lit(FILTER_NUMBERS)).cast("int"))
    return F.coalesce(F.getbit(number, F.xxhash64(word).bitwiseAND(63).cast("int")) == 1, F.lit(False))


def item_words(benchmark: DataFrame) -> DataFrame:
    """(item_id, words): the items' words; equal rows once, items without words left out."""
    parts = text_parts(F.col("text"))
    return (benchmark.select("item_id", F.filter(parts, lambda w: w != "").alias("words"))
            .select("item_id", F.transform("words", lower_ascii).alias("words"))
            .filter(F.size("words") > 0).distinct())


def anchors(items: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(word, item_id, least, around): the rarest word of every run of ten, with its neighbours in the item."""
    placed = items.select("item_id", "words", F.posexplode("words").alias("at", "word"))
    rated = (placed.join(frequencies, "word", "left")
             .groupBy("item_id", "words")
             .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("rated")))
    least = F.least(F.size("words"), F.lit(RUN))
    by_rarity = F.transform("rated", lambda r: F.struct(r["n"], r["word"], r["at"]))
    rarest = F.transform(F.sequence(F.lit(1), F.size("words") - least + 1),
                         lambda start: F.array_min(F.slice(by_rarity, start, least)))
    return (rated.select("item_id", "words", least.alias("least"), F.explode(F.array_distinct(rarest)).alias("anchor"))
            .select(F.col("anchor.word").alias("word"), "item_id", "least",
                    _around(F.col("words"), F.col("anchor.at")).alias("around")))


def _around(words: Column, at: Column) -> Column:
    """The nine words before a place, its own and the nine after it; null beyond the text."""
    return F.transform(F.sequence(at - RUN + 1, at + RUN - 1), lambda i: F.get(words, i))


def word_places(documents: DataFrame) -> DataFrame:
    """(doc_id, version, parts, at, part): every word of every document with its place among the parts."""
    split = documents.select("doc_id", F.xxhash64("text").alias("version"), text_parts(F.col("text")).alias("parts"))
    return split.select("doc_id", "version", "parts", F.posexplode("parts").alias("at", "part"))


def document_postings(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Places of the wanted words with the words around them, and one row per document for its length."""
    last = F.col("at") == F.size("parts") - 1
    is_wanted = (F.col("part") != "") & may_be_wanted(lower_ascii(F.col("part")), wanted.scalar())
    return (word_places(documents).withColumns({"is_last": last, "is_wanted": is_wanted})
            .filter("is_last or is_wanted")
            .select("doc_id", "version", "is_last", "is_wanted",
                    lower_ascii(F.col("part")).alias("word"),
                    (F.col("at") - _leading(F.col("parts"))).alias("at"),
                    F.when(F.col("is_last"), count_parts(F.col("parts"))).alias("n_words"),
                    F.when(F.col("is_wanted"), F.transform(_around(F.col("parts"), F.col("at")), lower_ascii)).alias("around")))


def matches(postings: DataFrame, anchored: DataFrame) -> DataFrame:
    """(doc_id, version, item_id, begin, end, near): shared runs around each common anchor.

    ``begin`` is null where the words around only meet in another order.
    """
    same = F.zip_with("around", "item_around", lambda a, b: F.when(a == b, F.lit("1")).otherwise(F.lit("0")))
    met = (postings.filter("is_wanted").join(anchored.withColumnRenamed("around", "item_around"), "word")
           .withColumn("same", F.array_join(same, "")))
    before, after = F.substring("same", 1, RUN - 1), F.substring("same", RUN + 1, RUN - 1)
    left = RUN - 1 - F.length(F.rtrim(before, F.lit("1")))
    right = RUN - 1 - F.length(F.ltrim(after, F.lit("1")))
    exact = left + right + 1 >= F.col("least")
    common = F.size(F.array_intersect(F.array_compact("around"), F.array_compact("item_around")))
    return (met.select("doc_id", "version", "item_id", F.when(exact, F.col("at") - left).alias("begin"),
                       F.when(exact, F.col("at") + right + 1).alias("end"),
                       (common >= F.least(F.lit(NEAR_WORDS), F.col("least"))).alias("near"))
            .filter("begin is not null or near"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    ``n_words`` counts the document's words and ``n_hit`` those inside a
    shared run; ``n_items`` counts the items with such runs and
    ``items_sha256`` is a digest of their ids; ``contaminated`` is whether any
    word is hit.  ``n_near`` counts the items of which at least eight words
    stand close together in any order.  Null and empty texts have no words.
    Rows that share an id are told apart by their texts.
    """
    items = materialize(item_words(benchmark), "benchmark_items")
    vocabulary = word_filter(items.select(F.explode("words").alias("word")).distinct())
    word = lower_ascii(F.col("part"))
    frequencies = (word_places(documents).select(word.alias("word"))
                   .filter(may_be_wanted(F.col("word"), vocabulary.scalar())).groupBy("word").agg(F.count("*").alias("n")))
    anchored = materialize(anchors(items, frequencies), "benchmark_anchors")
    postings = materialize(document_postings(documents, word_filter(anchored.select("word").distinct())), "document_postings")

    key = ["doc_id", "version"]
    found = matches(postings, anchored).distinct()
    covered = F.max("end").over(Window.partitionBy(*key).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1))
    runs = found.filter("begin is not null").select(*key, "begin", "end").distinct()
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(covered, F.lit(0))))
    hit = runs.withColumn("fresh", fresh).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    of_items = found.groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.col("begin").isNotNull(), F.col("item_id").cast("string")))).alias("items"),
        F.count_distinct(F.when(F.col("near"), F.col("item_id"))).alias("n_near"))
    lengths = postings.filter("is_last").select(*key, "n_words")

    def attach(rows: DataFrame, more: DataFrame) -> DataFrame:
        more = more.withColumnsRenamed({k: f"_{k}" for k in key})
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
        return rows.join(more, same, "left").drop(*[f"_{k}" for k in key])

    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return attach(attach(lengths, hit), of_items).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))
