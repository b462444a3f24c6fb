"""Find benchmark questions in documents, also where their numbers, names or units were changed.

Words are canonicalised first: numbers, units and capitalised names become
typed placeholders.  Windows of five canonical words are looked up among the
benchmark's by hash.  A capital that starts a sentence may belong to a name or
not, so such windows are looked up both ways.  A document holds an item if it has at least 0.8 of the
item's windows and its slots are consistent, that is, whatever took the place
of one filler of the item is the same throughout.  All of it runs as DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.text import ROW_KEY, read_documents, row_key

WINDOW_WORDS = 5
SIMILARITY = 0.8
#: A benchmark of more distinct windows than this is joined by a shuffle instead of a broadcast.
BROADCAST_WINDOWS = 1_000_000

#: Units of measure that stand for one another in reworded questions.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce ounces pound pounds "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years percent dollar dollars euro euros cent cents degree degrees meter meters metre metres kilometer kilometers"
).split()


#: Marks that may stand around a word.
MARKS = ".,;:!?|()[]{}<>\"'*#$&/-_"


def template(word: Column, before: Column) -> Column:
    """Hash of the placeholder of a number, unit or name, or of any other word in lower case; and ``maybe_name``.

    A name starts with one capital.  After the end of a sentence, or with no word ``before``, any word does, so there the
    word itself is hashed and maybe_name is true.
    """
    first, second = F.substring(word, 1, 1), F.substring(word, 2, 1)
    inside = F.coalesce(~F.substring(before, -1, 1).isin(*".!?:;|"), F.lit(False))
    capital = (first != F.lower(first)) & (second == F.lower(second))
    placeholder = (
        F.when(first.between("0", "9"), "<number>")
        .when(capital & inside, "<name>")
        .when(word.isin(UNITS), "<unit>")
        .otherwise(F.lower(word))
    )
    return F.struct(F.xxhash64(placeholder).alias("hash"), (capital & ~inside).alias("maybe_name"))


def template_windows(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys``, and for each window of five words its place and its template's hash; ``fillers`` are all words' hashes.

    A window with a word that may be a name gives a second row, in which it is one.
    A text of one to four words is one window; a null or blank one has none.
    """
    marked = F.filter(F.split(F.translate("text", "\t\n\x0b\x0c\r", " " * 5), " "), lambda w: w != "")
    bare = (
        texts.select(*keys, marked.alias("marked"))
        .where(F.size("marked") > 0)
        .withColumn("words", F.transform("marked", lambda w: F.btrim(w, F.lit(MARKS))))
    )
    hashed = bare.select(
        *keys,
        F.transform("words", lambda w, i: template(w, F.get("marked", i - 1))).alias("templates"),
        F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("fillers"),
    )
    last = F.greatest(F.size("templates") - WINDOW_WORDS, F.lit(0))
    placed = hashed.select("*", F.explode(F.sequence(F.lit(0), last)).alias("place"))
    words = [F.get("templates", F.col("place") + i) for i in range(WINDOW_WORDS)]
    plain = F.xxhash64(*[w["hash"] for w in words])
    named = F.xxhash64(*[F.when(w["maybe_name"], F.xxhash64(F.lit("<name>"))).otherwise(w["hash"]) for w in words])
    both = placed.select(*keys, "place", "fillers", plain.alias("plain"), named.alias("named"))
    window = F.when(F.col("plain") == F.col("named"), F.array("plain")).otherwise(F.array("plain", "named"))
    return both.select(*keys, "place", F.explode(window).alias("window"), "fillers")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Row key, doc_id and item_id where a document holds a benchmark item, with the share of its windows found.

    n_changed counts the item's words that stand for others in the document: 0 for a literal copy.  Repeated items
    count once.  An item of fewer than five words is found only in a document that is no longer itself.
    """
    items = benchmark.groupBy("item_id", "text").agg(F.lit(1))
    slots = F.slice("fillers", F.col("place") + 1, WINDOW_WORDS)
    wanted = template_windows(items, "item_id").select("window", "item_id", F.col("place").alias("item_place"), slots.alias("item_slots"))
    sizes = wanted.groupBy("item_id").agg(F.count_distinct("item_place").alias("n_windows"))
    windows = template_windows(docs.select("doc_id", "text", *row_key()), "doc_id", *ROW_KEY)
    if wanted.count() <= BROADCAST_WINDOWS:
        hits = windows.join(F.broadcast(wanted), "window").withColumn("slots", slots)
    else:
        hits = windows.select("doc_id", *ROW_KEY, "place", "window", slots.alias("slots")).join(wanted, "window")
    # One copy of an item keeps one distance between its places and the document's, up to words put in or left out.
    aligned = hits.groupBy("doc_id", *ROW_KEY, "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"),
        F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots")))).alias("pairs"),
    )
    consistent = F.size(F.array_distinct("pairs.item_slots")) >= similarity * F.size("pairs")
    changed = F.size(F.filter("pairs", lambda p: p["item_slots"] != p["slots"]))
    found = (
        aligned.where(consistent)
        .groupBy("doc_id", *ROW_KEY, "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"), F.min(changed).alias("n_changed"))
    )
    share = F.col("found") / F.col("n_windows")
    return (
        found.join(sizes, "item_id")
        .where(share >= similarity)
        .select("doc_id", *ROW_KEY, "item_id", share.alias("share"), "n_changed")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = contaminated(docs, benchmark, similarity).select(*ROW_KEY).distinct()
    rows = docs.select(*row_key(), F.struct("*").alias("doc"))
    return rows.join(found.hint("shuffle_hash"), ROW_KEY, "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it holds."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contaminated(read_documents(spark, sf_dir), benchmark).select("doc_id", "item_id", "share", "n_changed")
