"""Benchmark passages in training documents, found by spaced-seed hashing in Spark SQL.

A seed is a mask over a few neighbouring words that may ignore some of them.  All masked
windows of the benchmark items are joined with those of the documents.  The two masks for long
items together hit every stretch of twelve words of which at most two were replaced; the two
for items of six to eleven words hit every item of which at least 80 % stand.  Each hit fixes
how item and document lie against each other; there the words are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.staging import few, free_name, numbered, read, staged

LONG = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))  # word positions that a mask looks at, for items of STRETCH words or more
SHORT = ((0, 1, 2, 3), (0, 1, 4, 5))  # the same for shorter items
WHOLE = 6  # items of fewer words must stand word for word
STRETCH = 12  # words compared around a hit; the whole item where it is shorter
SHARE = 80  # hundredths of a stretch that must agree
BROADCAST_ROWS = 1_000_000  # benchmark windows sent to every task at most; beyond that both sides are shuffled


def word_codes(text: str) -> Column:
    """Hashes of the words of a text: runs of letters and digits in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def masks(size: int) -> tuple[tuple[int, ...], ...]:
    """The seeds that find an item of ``size`` words; a very short one is looked up as a whole."""
    return LONG if size >= STRETCH else SHORT if size >= WHOLE else (tuple(range(size)),)


def windows(coded: DataFrame, seeds: list[tuple[int, ...]], *keep: str) -> DataFrame:
    """``seed`` hash and first word position ``at`` of each masked window of ``codes``."""
    n = F.size("codes")

    def hashed(mask: tuple[int, ...]) -> Column:
        """One value for each word, null where the mask doesn't fit any more."""
        span, nothing = mask[-1] + 1, F.lit(None).cast("long")
        found = F.transform(F.sequence(F.lit(0), n - span), lambda i: F.xxhash64(F.lit(str(mask)), *(F.get("codes", i + k) for k in mask)))
        return F.when(n >= span, F.concat(found, F.array_repeat(nothing, span - 1))).otherwise(F.array_repeat(nothing, n))

    found = coded.where(n > 0).select(*keep, n.alias("n"), F.posexplode(F.concat(F.array().cast("array<bigint>"), *map(hashed, seeds))).alias("at", "seed"))
    return found.where("seed is not null").select(*keep, "seed", (F.col("at") % F.col("n")).cast("int").alias("at"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, agreeing``: documents that hold a passage of a benchmark item.

    A passage is twelve words in a row (the whole item, if it has six to eleven) of which at
    least 80 % stand at the same places in the document.  Items of one to five words count
    where they stand word for word, so an item of one common word is found in many documents.
    ``agreeing`` is the largest number of agreeing words in such a stretch.  Case and
    punctuation don't count.  Null and empty texts match nothing.  Rows with a null id are
    left out; repeated rows give one result.  Other columns are ignored.
    """
    items = benchmark.where("item_id is not null").select("item_id", word_codes("text").alias("codes"))
    items = staged(items.where(F.size("codes") > 0).dropDuplicates(), "items")
    size = F.least(F.size("codes"), F.lit(STRETCH))
    kinds: dict[tuple[tuple[int, ...], ...], list[int]] = {}
    for r in items.select(size.alias("size")).distinct().orderBy("size").collect():  # at most twelve
        kinds.setdefault(masks(r["size"]), []).append(r["size"])
    used = sorted({mask for kind in kinds for mask in kind})  # documents are searched for these alone
    found = [windows(items.where(size.isin(sizes)), list(kind), "item_id") for kind, sizes in kinds.items()]
    seeds = staged(reduce(DataFrame.union, found, windows(items.limit(0), [], "item_id")).withColumnRenamed("at", "item_at").distinct(), "seeds")
    known = F.broadcast(seeds) if seeds.count() <= BROADCAST_ROWS else seeds
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    hits = windows(texts.select("doc_id", word_codes("text").alias("codes")), used, "doc_id").join(known, "seed")
    placed = staged(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "hits")

    held = texts.join(few(placed.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", word_codes("text").alias("words"))
    pairs = staged(held, "held").join(placed, "doc_id").join(items, "item_id")
    first = F.greatest(F.lit(0), -F.col("shift"))
    length = F.least(F.size("codes"), F.size("words") - F.col("shift")) - first
    same = F.zip_with(F.slice("codes", first + 1, length), F.slice("words", first + F.col("shift") + 1, length), lambda a, b: (a == b).cast("int"))
    stretch = F.least(F.lit(STRETCH), F.size("codes"))
    laid = pairs.select("doc_id", "item_id", same.alias("same"), stretch.alias("stretch")).where("size(same) >= stretch")
    sums = F.transform(F.sequence(F.lit(1), F.size("same") - F.col("stretch") + 1), lambda i: F.aggregate(F.slice("same", i, F.col("stretch")), F.lit(0), lambda a, x: a + x))
    best = laid.select("doc_id", "item_id", "stretch", F.array_max(sums).alias("agreeing"))
    return best.where(F.col("agreeing") * 100 >= F.col("stretch") * SHARE).groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 6) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all else stays as it is.

    Items of fewer than ``least_words`` words remove nothing: a short answer such as "Yes" stands
    in most documents, and says nothing about where they come from.
    """
    row = free_name(docs, "_row")
    rows = numbered(docs, row)
    benchmark = benchmark.where(F.size(word_codes("text")) >= least_words)
    found = staged(leaks(rows.select(F.col(row).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(row)).distinct(), "leaking")
    return rows.join(few(found), row, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents to keep out of training because they give benchmark items away."""
    return leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
