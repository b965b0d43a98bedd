"""Group documents that share most of their word sequences, by a blocked sparse matrix product.

A document is the set of its distinct ``SHINGLE``-word sequences, a row of the
matrix of documents by sequences.  Two documents link when the overlap of their
rows is at least ``LEAST`` percent of their union.  The matrix times its
transpose holds all overlaps, and nearly all of it is never computed:

1. Documents of equal sets are one row from the start.
2. A sequence that no other row has can't overlap.  Rows with too many of them
   can't link at all.  A quarter of the sequences, chosen by hash, shows that for
   most rows; the rest are judged by all sequences of the rows that are left.
3. Linked rows share one of their rarest sequences: of ``n``, those that remain
   if the overlap that ``n`` asks for lies elsewhere, and one more.  Only rows
   that meet in such a column are multiplied.
4. The rows of a column follow the one of them that shares most of its
   sequences.  All followers of a row are multiplied in blocks, that row in each,
   which joins groups of near copies in one go.
5. Where the followers fill several blocks, those still apart from the row they
   follow are multiplied with all the other blocks, so no link is missed.

A block holds a bounded number of rows and sequences.  Its overlaps are summed
over slices of columns, pairs that can't reach the overlap that their sizes
ask for are discarded, and only one link per joined row leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.components import connected_components, stored
from strata.llm.words import Block, blocks, inside_texts, mix, range_hashes
from strata.operators.joins import lookup_join

SHINGLE = 4
LEAST = 85  # percent
BLOCK_CELLS = 1 << 20  # sequences in a block of rows
BLOCK_ROWS = 1 << 10
FIRST_COLUMNS = 4  # one in so many sequences is tried first

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SEEDS = np.array([0x8BB84B93962EACC9, 0x2D358DCCAA6C78A5], np.uint64)


def _sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct sequence, by text; texts of fewer words have one."""
    block = Block(block.first_row, _LOWER[block.data], block.offsets)
    at = block.word_offsets
    start = np.flatnonzero(inside_texts(at, SHINGLE))
    text = np.searchsorted(at, start, side="right") - 1
    short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < SHINGLE))
    hashes = range_hashes(block.word_hashes, np.concatenate([start, at[short]]), np.concatenate([start + SHINGLE, at[short + 1]]))
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _digests(text: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Two independent hashes of each text's whole set."""
    ends = np.searchsorted(text, np.arange(rows + 1))
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ seed))]) for seed in _SEEDS]
    return np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], axis=1)


def _digest_column(digests: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(16), len(digests), [None, pa.py_buffer(np.ascontiguousarray(digests).tobytes())]).cast(pa.binary())


def _each_block(docs: DataFrame, schema: str, made) -> DataFrame:
    """``made(block, its ids, text numbers, hashes, digests)`` for all blocks of ``docs``, columns ``id`` and ``text``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                text, hashes = _sets(block)
                columns = made(batch.column(0).slice(block.first_row, len(block)), text, hashes, _digests(text, hashes, len(block)))
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.mapInArrow(rows, schema)


def _documents(docs: DataFrame) -> DataFrame:
    """``(id, n, digest, part)`` of every row; ``part`` is half of the digest."""

    def made(ids, text, hashes, digests):
        sizes = np.bincount(text, minlength=len(ids))
        return [ids, pa.array(sizes, pa.int64()), _digest_column(digests), pa.array(digests[:, 0].copy().view(np.int64))]

    return _each_block(docs, f"id {docs.schema['id'].dataType.simpleString()}, n long, digest binary, part long", made)


def _first_columns(docs: DataFrame) -> DataFrame:
    """``(shingle, part)`` for one in ``FIRST_COLUMNS`` of the sequences."""

    def made(ids, text, hashes, digests):
        chosen = hashes % np.uint64(FIRST_COLUMNS) == 0
        return [pa.array(hashes[chosen].view(np.int64)), pa.array(digests[text[chosen], 0].view(np.int64))]

    return _each_block(docs, "shingle long, part long", made)


def _rows(docs: DataFrame) -> DataFrame:
    """``(id, digest, shingles)``: the whole rows of the matrix."""

    def made(ids, text, hashes, digests):
        ends = np.searchsorted(text, np.arange(len(ids) + 1))
        return [ids, _digest_column(digests), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))]

    return _each_block(docs, f"id {docs.schema['id'].dataType.simpleString()}, digest binary, shingles array<long>", made)


def _can_link(n: Column, shared: Column) -> Column:
    return shared * 100 >= n * LEAST


def _linkable(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct rows that share enough of their first columns with others, numbered as ``row``."""
    # Few sequences repeat, so they are sent as they are instead of being grouped twice.
    holders = _first_columns(docs).repartition("shingle").groupBy("shingle").agg(F.min("part").alias("part"), F.max("part").alias("other"))
    lonely = holders.where("part = other").groupBy("part").agg(F.count(F.lit(1)).alias("lonely"))
    left = classes.join(lonely, "part", "left").where(_can_link(F.col("n"), F.col("n") - F.coalesce("lonely", F.lit(0))))
    return stored(left.select(F.monotonically_increasing_id().alias("row"), "n", "first_id", "digest"), "linkable")


def _matrix(docs: DataFrame, linkable: DataFrame) -> DataFrame:
    """``(row, n, shingles)`` of the linkable rows."""
    texts = lookup_join(docs, linkable.select("first_id"), "id", "first_id", how="inner", keys_repeat=False)
    # A repeated id may bring other texts along; the digest tells them apart.
    rows = _rows(texts.select("id", "text")).select("digest", "shingles").join(linkable, "digest")
    return stored(rows.select("row", "n", "shingles"), "matrix-rows")


def _rare_cells(rows: DataFrame) -> DataFrame:
    """``(shingle, row, n, shared)``: the rarest sequences of each row, one of which every linked row has too."""
    cells = rows.select("row", "n", F.explode("shingles").alias("shingle"))
    own = Window.partitionBy("row")
    shared = cells.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("held > 1")
    linkable = shared.withColumn("shared", F.count(F.lit(1)).over(own)).where(_can_link(F.col("n"), F.col("shared")))
    spare = F.col("shared") - F.ceil(F.col("n") * LEAST / 100)
    ranked = linkable.withColumn("rank", F.row_number().over(own.orderBy("held", "shingle")))
    return ranked.where(F.col("rank") <= spare + 1).select("shingle", "row", "n", "shared")


def _joined_rows(sizes: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """For each row of a block the first row that it is joined with, by links inside the block."""
    n = len(sizes)
    label = np.arange(n)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left = np.bincount(row, minlength=n)
    needed = (sizes[:, None] + sizes[None, :]) * LEAST / (100 + LEAST)
    overlap = np.zeros((n, n), np.float32)
    width = max(BLOCK_ROWS, (BLOCK_CELLS << 2) // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        if not np.triu(overlap + np.minimum.outer(left, left) >= needed - 1e-6, 1).any():
            return label
        own = slice(*np.searchsorted(column, [first, first + width]))
        part = np.zeros((n, min(width, int(column[-1]) + 1 - first)), np.float32)
        part[row[own], column[own] - first] = 1
        overlap += part @ part.T
        left -= np.bincount(row[own], minlength=n)
    linked = overlap.astype(np.int64) * (100 + LEAST) >= (sizes[:, None] + sizes[None, :]) * LEAST
    np.fill_diagonal(linked, True)
    while True:
        least = np.where(linked, label[None, :], n).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _multiply(placed: DataFrame, rows: DataFrame) -> DataFrame:
    """``(a, b)``: rows joined by the product of each block; ``placed`` has ``block`` and ``row``."""

    def links(block: pa.Table) -> pa.Table:
        names, cells = block.column("row").combine_chunks(), block.column("shingles").combine_chunks()
        sizes = np.diff(cells.offsets.to_numpy())
        _, column, held = np.unique(cells.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sizes)), sizes)
        shared = held[column] > 1
        number = np.cumsum(held > 1) - 1
        first = _joined_rows(sizes, row[shared], number[column[shared]])
        joined = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": names.take(pa.array(joined)), "b": names.take(pa.array(first[joined]))})

    full = placed.join(rows.select(F.col("row").alias("name"), "shingles"), F.col("row") == F.col("name")).select("block", "row", "shingles")
    return full.groupBy("block").applyInArrow(links, "a long, b long")


def _parts(which: Column) -> Column:
    """Into how many blocks the chosen rows of a group are split."""
    weight = F.greatest("n", F.lit(BLOCK_CELLS // BLOCK_ROWS))
    return F.coalesce(F.ceil(F.sum(F.when(which, weight)) / BLOCK_CELLS), F.lit(0)).cast("int")


def _followers(cells: DataFrame) -> DataFrame:
    """``(lead, row, n)``: rows that meet in a column, under the one of them that shares most of its sequences."""
    leads = cells.groupBy("shingle").agg(F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("lonely"), "row")).alias("lead"))
    return stored(cells.join(leads, "shingle").select(F.col("lead.row").alias("lead"), "row", "n").distinct(), "followers")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("row"), F.greatest(parts, F.lit(1))).cast("int")


def _first_links(followers: DataFrame, rows: DataFrame) -> DataFrame:
    """Multiply each block of a lead's followers, with the lead in all of them."""
    parts = followers.groupBy("lead").agg(_parts(F.lit(True)).alias("parts"))
    split = followers.where("row <> lead").join(parts, "lead").select("lead", _part("parts").alias("part"), "row")
    leads = parts.select("lead", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("lead").alias("row"))
    return stored(_multiply(split.union(leads).select(F.struct("lead", "part").alias("block"), "row"), rows), "first-links")


def _other_links(followers: DataFrame, rows: DataFrame, links: DataFrame) -> DataFrame:
    """Multiply the followers that are not in their lead's group yet with all other blocks of the lead."""
    split = followers.groupBy("lead").agg(_parts(F.lit(True)).alias("parts")).where("parts > 1").select("lead")
    groups = connected_components(links, "a", "b").toDF("member", "in_group")
    known = lookup_join(followers.join(split, "lead"), groups, "row", "member").select("lead", "row", "n", F.coalesce("in_group", "row").alias("grouped"))
    known = stored(known, "split-followers")
    own = known.where("row = lead").select("lead", F.col("grouped").alias("lead_group"))
    sides = known.join(own, "lead").withColumn("apart", F.col("grouped") != F.col("lead_group"))
    counts = sides.groupBy("lead").agg(_parts(~F.col("apart")).alias("near"), _parts(F.col("apart")).alias("far")).where("far > 0")
    placed = sides.join(counts, "lead").withColumn("part", F.when(F.col("apart"), _part("far")).otherwise(_part("near")))
    each_far = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("far") - 1)))
    each_near = placed.where("apart").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("near") - 1)))
    blocks_ = (
        each_far.where("apart").select("lead", F.lit(True).alias("apart"), F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "row")
        .union(each_far.where("not apart").select("lead", F.lit(False), "part", "with", "row"))
        .union(each_near.select("lead", F.lit(False), "with", "part", "row"))
    )
    return stored(_multiply(blocks_.select(F.struct("lead", "apart", "low", "high").alias("block"), "row"), rows), "other-links")


def _all_links(rows: DataFrame) -> DataFrame:
    followers = _followers(stored(_rare_cells(rows), "rare-cells"))
    links = _first_links(followers, rows)
    return links.union(_other_links(followers, rows, links))


def overlap_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row: the size of its set and the smallest id that links lead to.

    A null text, or one without words, has an empty set and links with nothing.
    Repeated ids are compared by their own texts.  A row with a null id is
    compared if it has an equal row with an id, and is a group of its own
    otherwise.  Other columns of ``docs`` play no part.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    documents = stored(_documents(source), "digests")
    classes = stored(documents.where("n > 0").groupBy("digest", "part", "n").agg(F.min("id").alias("first_id")), "classes")
    linkable = _linkable(source, classes)
    groups = connected_components(_all_links(_matrix(source, linkable)), "a", "b").toDF("member", "in_group")
    grouped = lookup_join(linkable, groups, "row", "member", keys_repeat=False)
    grouped = stored(grouped.select(F.coalesce("in_group", "row").alias("grouped"), "first_id", F.col("digest").alias("linked")), "groups")
    least = grouped.groupBy(F.col("grouped").alias("group")).agg(F.min("first_id").alias("component_id"))
    linked = stored(lookup_join(grouped, least, "grouped", "group").select("linked", "component_id"), "linked")
    named = lookup_join(classes, linked, "digest", "linked", keys_repeat=False)
    named = stored(named.select(F.col("digest").alias("set"), F.coalesce("component_id", "first_id").alias("component_id")), "named-sets")
    found = lookup_join(documents, named, "digest", "set")
    return found.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def overlap_groups_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of overlapping texts in the ``documents`` table."""
    return overlap_groups(spark.read.parquet(f"{folder}/documents.parquet"))
