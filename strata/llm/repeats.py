"""Remove long word sequences that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Every window that also starts in a
document with a smaller id is repeated, and its words are removed.  Windows are
edges of a De Bruijn graph of the corpus, and far too many to compare one by
one, so the graph is compacted first:

1. Each window is named after the smallest hash among its short word sequences.
   Neighbouring windows mostly share that anchor.  Such a run of windows is a
   path, known by its anchor and the hash of its words, and takes one row.
2. A path that occurs in several documents is repeated as a whole in all but
   the first.  If its anchor has no other path, nothing branches there and the
   matter is settled by an aggregation and a join.
3. Where an anchor has several paths, documents part or meet.  Only there are
   single windows compared, each path once, where it first occurs.
4. The repeated places come back to the documents as word positions, and the
   words at them are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.llm.words import Block, blocks, inside_texts, range_hashes, window_hashes
from strata.operators.joins import lookup_join

WINDOW = 50
ANCHOR = 16


def _packed(first: str, last: str) -> Column:
    """A range of windows as one number, which takes far less room in a list than a struct."""
    return F.shiftleft(F.col(first).cast("long"), 32).bitwiseOR(F.col(last).cast("long"))


def _anchors(keys: np.ndarray, span: int) -> np.ndarray:
    """Position of the first smallest key among each ``span`` consecutive keys."""
    least, at, width = keys, np.arange(len(keys)), 1
    while width < span:
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    return at


def _paths(block: Block, window: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor hash, word hash, first and last window of each path, windows counted from the text's start."""
    words, at = block.word_hashes, block.word_offsets
    start = np.flatnonzero(inside_texts(at, window))
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    size = min(ANCHOR, window)
    keys = window_hashes(words, size)
    anchor = _anchors(keys, window - size + 1)[start]
    text = np.searchsorted(at, start, side="right") - 1
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    content = range_hashes(words, start[first], start[last] + window, 1)
    of = text[first]
    return of, keys[anchor[first]].view(np.int64), content.view(np.int64), start[first] - at[of], start[last] - at[of]


def _path_rows(docs: DataFrame, window: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                of, anchor, content, first, last = _paths(block, window)
                ids = batch.column(0).take(pa.array(of + block.first_row))
                columns = [ids, pa.array(anchor), pa.array(content), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "anchor", "content", "first", "last"])

    return docs.mapInArrow(rows, f"id {docs.schema['id'].dataType.simpleString()}, anchor long, content long, first int, last int")


def _expand(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every window in a column of range lists; nulls have none."""
    offsets = np.diff(ranges.offsets.to_numpy()) if len(ranges) else np.zeros(0, int)
    offsets = np.where(ranges.is_null().to_numpy(zero_copy_only=False), 0, offsets)
    packed = ranges.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    first, last = packed >> 32, packed & 0xFFFFFFFF
    count = last - first + 1
    row = np.repeat(np.repeat(np.arange(len(ranges)), offsets), count)
    return row, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


def _windows(text: Column, ranges: Column, window: int) -> Column:
    """Two hashes and the number of each window of ``text`` in ``ranges``."""

    @F.arrow_udf("array<struct<hash1: long, hash2: long, first: int>>")
    def made(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        row, number = _expand(ranges)
        ends = np.searchsorted(row, np.arange(len(texts) + 1))
        hashes = np.zeros((2, len(row)), np.uint64)
        for block in blocks(texts):
            own = slice(ends[block.first_row], ends[block.first_row + len(block)])
            start = block.word_offsets[row[own] - block.first_row] + number[own]
            for variant in (0, 1):
                hashes[variant, own] = range_hashes(block.word_hashes, start, start + window, variant)
        columns = [pa.array(hashes[0].view(np.int64)), pa.array(hashes[1].view(np.int64)), pa.array(number.astype(np.int32))]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(columns, names=["hash1", "hash2", "first"]))

    return made(text, ranges)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(id, ranges)``: first and last window of each run in ``id`` that a smaller id also has, packed.

    ``docs`` has the columns ``id`` and ``text``.
    """
    paths = stored(_path_rows(docs, window), "paths")
    contents = paths.groupBy("anchor", "content").agg(F.min("id").alias("origin"), F.max("id").alias("latest"))
    branching = contents.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("branches"))
    known = contents.join(branching, "anchor").where("branches or origin < latest").select("anchor", "content", "origin", "branches")
    placed = stored(paths.join(known, ["anchor", "content"]).where("branches or id > origin"), "placed-paths")
    repeated = placed.where("id > origin").select("id", "first", "last")

    open_paths = placed.where("id = origin").groupBy("id").agg(F.collect_list(_packed("first", "last")).alias("ranges"))
    open_paths = stored(open_paths.withColumnRenamed("id", "path_id"), "open-paths")
    texts = lookup_join(docs, open_paths, "id", "path_id", how="inner", keys_repeat=False)
    windows = stored(texts.select("id", F.inline(_windows(F.col("text"), F.col("ranges"), window))), "windows")
    origins = windows.groupBy("hash1", "hash2").agg(F.min("id").alias("origin"), F.max("id").alias("latest")).where("origin < latest")
    met = windows.join(origins.drop("latest"), ["hash1", "hash2"]).where("id > origin").select("id", "first", F.col("first").alias("last"))
    return repeated.union(met).groupBy("id").agg(F.collect_list(_packed("first", "last")).alias("ranges"))


def _remove(text: Column, ranges: Column, window: int) -> Column:
    @F.arrow_udf("kept string, n_words long, n_removed long")
    def made(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        row, number = _expand(ranges)
        ends = np.searchsorted(row, np.arange(len(texts) + 1))
        kept, n_words, n_removed = [], [], []
        for i, value in enumerate(texts):
            words = (value.as_py() or "").encode().split()  # at the ASCII white space
            n_words.append(len(words))
            own = number[ends[i] : ends[i + 1]]
            if len(own):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, own, 1)
                np.add.at(change, own + window, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=["kept", "n_words", "n_removed"])

    return made(text, ranges)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc_id, kept, n_words, n_removed)`` for each row: the text's remaining words, joined by single spaces.

    A null text has no words.  Rows that share an id are one origin: none of
    them loses words to another, and what one of them loses is not taken from
    the others unless they have it at the same place.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    ranges = stored(repeated_windows(source, window).withColumnRenamed("id", "range_id"), "repeated-windows")
    joined = lookup_join(source, ranges, "id", "range_id", keys_repeat=False)
    return joined.select(F.col("id").alias(doc_id), _remove(F.col("text"), F.col("ranges"), window).alias("r")).select(doc_id, "r.*")


def substring_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept and removed in every row of the ``documents`` table, with a digest of the remaining text."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
