"""Find benchmark items inside documents by an exact prefix filter on hashed shingles.

An item counts as leaked if a document holds at least ``CONTAINMENT`` of the
item's distinct shingles of five words.  Words are runs of letters and digits,
compared in lower case.  Nothing but DataFrame functions touches the texts.

Shingles are ordered by their hash.  If a document has a share ``c`` of an
item's ``n`` shingles, it must have one of the item's ``n - ceil(c * n) + 1``
smallest, which are the item's signature.  Documents may be of any length: only
their shingles up to the largest hash of all signatures are looked up, and no
item is missed.  Candidates are then verified
by counting the item's shingles in the document, as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.operators.sizes import row_count

SHINGLE = 5
CONTAINMENT = 0.8
BROADCAST_ROWS = 500_000  # of signatures or document ids, at 16 bytes or so each


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text.cast("string")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(items: Column, combine) -> Column:
    """``combine`` of each ``SHINGLE`` consecutive entries; none if there are fewer."""

    def of(a: Column) -> Column:
        windows = F.transform(a, lambda x, i: combine(x, *[F.get(a, i + k) for k in range(1, SHINGLE)]))
        return F.slice(windows, 1, F.greatest(F.size(a) - (SHINGLE - 1), F.lit(0)))

    return F.get(F.transform(F.array(items), of), F.lit(0))  # the array is computed once and bound to a name


def _hashed(text: Column) -> Column:
    return _windows(F.transform(_words(text), lambda w: F.xxhash64(w)), F.xxhash64)


def _spelled(text: Column) -> Column:
    return F.array_distinct(_windows(_words(text), lambda *w: F.concat_ws(" ", *w)))


def _small(df: DataFrame) -> DataFrame:
    """``df``, to be sent to every task if it is within the bound; else both sides of a join are shuffled."""
    return F.broadcast(df) if row_count(df) <= BROADCAST_ROWS else df


def leaked_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, item_id, n_found, n_shingles)`` of each item that a document leaks.

    Null texts and items of fewer than five words leak nothing.  Repeated rows
    give one result.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    items = benchmark.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").cast("string").alias("content")).distinct()
    items = items.select("item", F.xxhash64("item", "content").alias("key"), _spelled(F.col("content")).alias("shingles"), F.array_sort(F.array_distinct(_hashed(F.col("content")))).alias("hashes"))
    items = stored(items.where(F.size("shingles") > 0).withColumn("n", F.size("shingles")), "benchmark-shingles")

    keep = F.size("hashes") - F.ceil(F.lit(CONTAINMENT) * F.size("hashes")) + 1
    signatures = stored(items.select("key", F.explode(F.slice("hashes", 1, keep.cast("int"))).alias("hash")), "signatures")
    highest = signatures.agg(F.max("hash")).first()[0]
    if highest is None:
        return source.limit(0).join(items.select("item", "n").limit(0), F.lit(True)).select(F.col("id").alias(doc_id), F.col("item").alias(item_id), F.col("n").alias("n_found"), F.col("n").alias("n_shingles"))

    shingles = source.select("id", F.explode(_hashed(F.col("text"))).alias("hash")).where(F.col("hash") <= highest)
    candidates = stored(shingles.join(_small(signatures), "hash").select("id", "key").distinct(), "leak-candidates")
    ids = stored(candidates.select("id").distinct(), "leak-documents")
    texts = source.join(_small(ids), "id").select("id", _spelled(F.col("text")).alias("found_in"))
    found = candidates.join(texts, "id").join(_small(items), "key").withColumn("n_found", F.size(F.array_intersect("shingles", "found_in")))
    return found.where(F.col("n_found") >= CONTAINMENT * F.col("n")).select(F.col("id").alias(doc_id), F.col("item").alias(item_id), "n_found", F.col("n").alias("n_shingles")).distinct()


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with their columns unchanged."""
    leaked = stored(leaked_items(docs, benchmark, doc_id, text).select(F.col(doc_id).alias("_leaked")).distinct(), "leaks")
    return docs.join(_small(leaked), docs[doc_id] == leaked["_leaked"], "left_anti")


def leaks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table inside rows of the ``documents`` table."""
    return leaked_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
