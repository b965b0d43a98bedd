"""Group near-duplicate texts by DartMinHash signatures and verified similarity.

A text is the weighted set of its shingles of five words; a shingle weighs as
much as it occurs.  The similarity of two texts is the sum of the smaller
weights over the sum of the larger ones.

1. Texts with the same words form one group at once, so copies cost no
   comparisons; the one with the smallest id stands for them.
2. Darts are thrown at the region that a shingle's weight spans.  They land by
   hashing, so equal regions catch equal darts.  Each coordinate of the
   signature keeps its earliest dart, and only the earliest part of each
   region is looked at, so the work per text is little more than one hash per
   shingle.  Two signatures agree in a coordinate with a probability equal to
   the similarity.
3. Texts that agree in a whole band of coordinates meet in a bucket.  Each is
   compared with the bucket's hub, the text that meets the most others.
4. Comparisons count shared shingles exactly.  Texts of similarity 0.8 or more
   are linked, and linked texts form a group.
5. Where that leaves a bucket in several groups, texts outside its largest one
   become hubs too, a few at first and then ever more.  It ends when any two
   texts of a bucket are in one group or have been compared.  Texts that are
   grouped early need no more comparisons, so these don't grow with the pairs
   of similar texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components, stored
from strata.llm.words import Block, blocks, inside_texts, mix, window_hashes
from strata.operators.sizes import row_count

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 4
BROADCAST_IDS = 1_000_000
FIRST_HUBS = 4  # further hubs of a bucket in the first round; each round after that has four times as many

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.iinfo(np.uint64).max


def shingles_of(block: Block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Unit-weight elements and their text numbers: the n-th occurrence of a shingle is an element of its own.

    A text of fewer words than a shingle has one element for all its words.
    """
    at = block.word_offsets
    whole = np.flatnonzero(inside_texts(at, size))
    n_words = np.diff(at)
    text = np.repeat(np.arange(len(block)), n_words)
    keys, texts = [window_hashes(block.word_hashes, size)[whole]], [text[whole]]
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        if len(short):
            keys.append(window_hashes(block.word_hashes, n)[at[short]] + np.uint64(n))
            texts.append(short)
    key, text = np.concatenate(keys), np.concatenate(texts)
    order = np.argsort(key ^ mix(text.astype(np.uint64) + np.uint64(1)))
    key, text = key[order], text[order]
    first = np.ones(len(key), bool)
    first[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    places = np.arange(len(key))
    occurrence = places - np.maximum.accumulate(np.where(first, places, 0))
    return np.where(occurrence > 0, mix(key + occurrence.astype(np.uint64) * _STEP), key), text


def dart_signatures(elements: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates, a row for each of ``texts``; a text without elements has no darts.

    Darts hit an element's region at exponentially spaced times.  Enough time
    is allowed to fill all coordinates of most texts; the others get twice as
    much until theirs are full.
    """
    weight = np.bincount(text, minlength=texts)
    time = size * (np.log(size) + 2) / np.maximum(weight, 1)
    signature = np.full(texts * size, _NONE, np.uint64)
    open_texts = weight > 0
    while open_texts.any():
        own = open_texts[text]
        seed, of = elements[own], text[own]
        at = np.zeros(len(seed))
        while len(seed):
            seed = seed + _STEP
            dart = mix(seed)
            at = at - np.log((dart >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
            early = at <= time[of]
            seed, of, at, dart = seed[early], of[early], at[early], mix(dart[early])
            ordered = at.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
            np.minimum.at(signature, of * size + (dart % np.uint64(size)).astype(np.int64), ordered)
        open_texts &= (signature.reshape(texts, size) == _NONE).any(axis=1)
        time = np.where(open_texts, 2 * time, time)
    return signature.reshape(texts, size)


def _fingerprint(text: Column) -> Column:
    """Two hashes of all words, the number of shingles and the keys of the signature's bands; null for a text without words."""

    @F.arrow_udf("words1 long, words2 long, size long, bands array<long>")
    def made(texts: pa.Array) -> pa.Array:
        keys, bands, sizes = [np.zeros((0, 2), np.int64)], [np.zeros((0, BANDS), np.int64)], [np.zeros(0, np.int64)]
        for block in blocks(texts):
            n_words, n = np.diff(block.word_offsets), len(block)
            place = np.arange(block.word_offsets[-1]) - np.repeat(block.word_offsets[:-1], n_words)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(block.word_hashes ^ mix(place.astype(np.uint64) + np.uint64(seed))))]) for seed in (1, 1 << 40)]
            keys.append(np.stack([s[block.word_offsets[1:]] - s[block.word_offsets[:-1]] for s in sums], axis=1).view(np.int64))
            elements, of = shingles_of(block)
            signature = dart_signatures(elements, of, n, BANDS * BAND_ROWS).reshape(n, BANDS, BAND_ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for row in range(BAND_ROWS):
                band = mix(band * _STEP + signature[:, :, row])
            bands.append(band.view(np.int64))
            sizes.append(np.bincount(of, minlength=n))
        key, band, size = np.concatenate(keys), np.concatenate(bands), np.concatenate(sizes)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(band) + 1, dtype=np.int32) * BANDS), pa.array(band.ravel()))
        columns = [pa.array(key[:, 0]), pa.array(key[:, 1]), pa.array(size), lists]
        return pa.StructArray.from_arrays(columns, names=["words1", "words2", "size", "bands"], mask=pa.array(size == 0))

    return made(text)


def _shingles(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def made(texts: pa.Array) -> pa.Array:
        ends, elements = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for block in blocks(texts):
            element, of = shingles_of(block)
            elements.append(element[np.argsort(of, kind="stable")].view(np.int64))
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(of, minlength=len(block))))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(elements)))

    return made(text)


def _first_hubs(buckets: DataFrame) -> DataFrame:
    """``(band, hub, hub_size, hub_group)``: the text of each bucket that meets the most others."""
    degree = buckets.groupBy("id").agg(F.sum("n").alias("degree"))
    ranked = buckets.join(degree, "id")
    hubs = ranked.groupBy("band").agg(F.max(F.struct("degree", "id", "size")).alias("hub"))
    return hubs.select("band", F.col("hub.id").alias("hub"), F.col("hub.size").alias("hub_size"), F.col("hub.id").alias("hub_group"))


def _meetings(buckets: DataFrame, hubs: DataFrame) -> DataFrame:
    """``(id, hub, shared)``: each text that meets a hub of another group and about its size, and in how many buckets."""
    # Texts can't be more similar than their sizes.
    near = F.least("size", "hub_size") >= SIMILARITY * F.greatest("size", "hub_size")
    return buckets.join(hubs, "band").where((F.col("group") != F.col("hub_group")) & near).groupBy("id", "hub").agg(F.count(F.lit(1)).alias("shared"))


def _left_out(buckets: DataFrame, hubs: DataFrame) -> DataFrame:
    """``(id, left)``: texts that may miss a link, and how many such texts meet in one of their buckets at most.

    Those are the texts of a bucket other than its hub, but for those of one group.
    """
    waiting = buckets.join(hubs.select("band", F.col("hub").alias("id")), ["band", "id"], "left_anti")
    counts = waiting.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("band").agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("all"))
    largest = largest.select("band", F.col("most.group").alias("largest"), (F.col("all") - F.col("most.n")).alias("left")).where("left > 0")
    return waiting.join(largest, "band").where("group <> largest").groupBy("id").agg(F.max("left").alias("left"))


def _ordered(a: str, b: str) -> tuple[Column, Column]:
    """The two columns with the smaller value first, so that a pair is the same in either direction."""
    return F.least(a, b).alias(a), F.greatest(a, b).alias(b)


def _similar(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Those of the ``(id, hub)`` pairs whose exact similarity reaches the threshold."""
    other = shingles.select(F.col("id").alias("hub"), F.col("shingles").alias("of_hub"))
    both = pairs.join(shingles, "id").join(other, "hub")
    common = F.size(F.array_intersect("shingles", "of_hub"))
    return both.where(common >= SIMILARITY * (F.size("shingles") + F.size("of_hub") - common)).select("id", "hub")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, group_id, grouping_links)`` for each row of ``docs``.

    ``group_id`` is the smallest id of the row's group.  ``grouping_links`` counts
    the verified links of its text that were used for grouping; texts that are
    in one group already aren't compared, so it may be similar to more.  Null texts and texts
    without words are groups of their own.  Rows with the same id count as one
    document once one of their texts is linked.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    prints = stored(source.select("id", _fingerprint(F.col("text")).alias("p")).select("id", "p.*"), "fingerprints")
    worded = prints.where("words1 is not null")
    copies = worded.groupBy("words1", "words2").agg(F.min("id").alias("first"))
    members = stored(worded.select("id", "words1", "words2").join(copies, ["words1", "words2"]).select("id", "first", "words1", "words2").distinct(), "copies")

    # A text's shingles and buckets come from the row that stands for its copies.
    own = members.where("id = first").select("id", "words1", "words2")
    bands = worded.join(own, ["id", "words1", "words2"]).dropDuplicates(["id", "words1", "words2"]).select("id", "size", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(bands.join(shared, "band").withColumn("group", F.col("id")), "buckets")
    hubs = stored(_first_hubs(buckets), "hubs")
    pairs = stored(_meetings(buckets, hubs), "pairs")

    ids = stored(buckets.select("id").distinct(), "compared")
    near = F.broadcast(ids) if row_count(ids) <= BROADCAST_IDS else ids
    shingles = stored(source.join(near, "id").select("id", _shingles(F.col("text")).alias("shingles")), "shingles")

    # First each text with the hub it meets most often, then the pairs which that left in different groups.
    best = pairs.groupBy("id").agg(F.max(F.struct("shared", "hub")).alias("best")).select("id", F.col("best.hub").alias("hub"))
    links = stored(_similar(best, shingles), "near-links")
    groups = connected_components(links, "id", "hub")
    of_id = groups.toDF("id", "id_group")
    of_hub = groups.toDF("hub", "hub_group")
    apart = (
        pairs.select("id", "hub").join(best, ["id", "hub"], "left_anti").join(of_id, "id", "left").join(of_hub, "hub", "left")
        .where(F.coalesce("id_group", "id") != F.coalesce("hub_group", "hub")).select("id", "hub")
    )
    more = stored(_similar(apart, shingles), "near-links")
    links = links.union(more)
    groups = connected_components(links, "id", "hub")

    # A text that becomes a hub now is one in all its buckets.  After that it has met all others and leaves them.
    number = FIRST_HUBS
    while True:
        grouped = buckets.join(groups.toDF("id", "component"), "id", "left").withColumn("group", F.coalesce("component", "group"))
        grouped = stored(grouped.select("band", "id", "size", "group"), "grouped-buckets")
        left = stored(_left_out(grouped, hubs), "left-out")
        if left.isEmpty():
            break
        chosen = stored(left.where(F.pmod(F.xxhash64("id"), "left") < number).select("id"), "chosen-hubs")
        number *= 4
        as_hubs = grouped.join(chosen, "id").select("band", F.col("id").alias("hub"), F.col("size").alias("hub_size"), F.col("group").alias("hub_group"))
        apart = stored(_meetings(grouped, as_hubs).select(*_ordered("id", "hub")).distinct(), "pairs")
        more = stored(_similar(apart, shingles), "near-links")
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(links, "id", "hub")
        buckets = grouped.join(chosen, "id", "left_anti")

    groups = groups.toDF("first", "component")
    ends = links.select(*_ordered("id", "hub")).distinct().select(F.explode(F.array("id", "hub")).alias("first")).groupBy("first").agg(F.count(F.lit(1)).alias("links"))
    found = (
        members.join(groups, "first", "left").join(ends, "first", "left")
        .select("id", "words1", "words2", F.coalesce("component", "first").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    result = prints.select("id", "words1", "words2").join(found, ["id", "words1", "words2"], "left")
    return result.select(F.col("id").alias(doc_id), F.coalesce("group_id", "id").alias("group_id"), F.coalesce("links", F.lit(0)).alias("grouping_links"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id names their group, with their columns unchanged."""
    groups = near_duplicate_groups(docs, doc_id, text)
    dropped = stored(groups.where(F.col(doc_id) != F.col("group_id")).select(F.col(doc_id).alias("_dropped")).distinct(), "near-copies")
    if row_count(dropped) <= BROADCAST_IDS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, docs[doc_id] == dropped["_dropped"], "left_anti")


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
