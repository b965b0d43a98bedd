"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised where they lie and cut into pieces no longer than a
sequence.  How pieces share sequences depends on their lengths alone, so the
packing is planned on the number of pieces of each length: a table no longer
than a sequence, whatever the size of the corpus.  The plan is found by bin
completion.  Around the largest piece left, a branch-and-bound search goes
through the undominated fillings of the rest of the sequence, starts from the
best fit and prunes by the waste still to be avoided.  The filling is repeated
as often as the counts allow, so the number of searches is bounded by the
number of lengths, not of pieces.

Pieces are then numbered within their length by a distributed sort and look
up their place in the plan.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.operators.keys import dense_key
from strata.session import new_run_dir

END_OF_DOCUMENT = 0
SEARCH_NODES = 2000  # of one filling; bounds the effort, the best filling found so far is used

_CACHED_CHUNKS = 1_000_000  # about 200 MB
_SENTENCE_END = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]")
_CAPITALISED = re.compile("[A-ZÀ-ÖØ-Þ][A-Za-zÀ-ÖØ-öø-ÿ]*")
_PIECES = "piece int, start long, length long, ids_crc32 long"


class _ChunkIds(dict):
    """Token ids of text between spaces, as little-endian bytes, remembered for the next occurrence.

    The tokenizer treats spaces only as boundaries, so the ids of a text are
    those of its chunks in order.  It also ignores case and separates a word
    from the full stop or comma behind it, so such chunks are put together from
    the ids of the plain word.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, chunk: str) -> bytes:
        if _SENTENCE_END.fullmatch(chunk):
            ids = self[chunk[:-1]] + self[chunk[-1]]
        elif _CAPITALISED.fullmatch(chunk):
            ids = self[chunk.lower()]
        else:
            tokens = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(chunk) <= 64:
            if len(self) >= _CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


@lru_cache(maxsize=1)
def _chunk_ids(tokenizer_json: str) -> _ChunkIds:
    """One memory per worker process, kept from task to task."""
    return _ChunkIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: its document, number, start, length and checksum.

    A document is its tokens followed by ``END_OF_DOCUMENT``; a null text has
    only that.  ``with_ids`` adds the token ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunk_ids(shared.value)
        for batch in batches:
            row, piece, crc, length, ids = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                parts = (value.as_py() or "").replace("\n", " ").split(" ")
                tokens = b"".join(map(chunks.__getitem__, parts)) + end
                for number, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    row.append(i)
                    piece.append(number)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<u4").astype(np.int32))
            columns = [
                batch.column(0).take(pa.array(row, pa.int64())),
                pa.array(piece, pa.int32()),
                pa.array([capacity * p for p in piece], pa.int64()),
                pa.array(length, pa.int64()),
                pa.array(crc, pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {id_type}, {_PIECES}" + (", ids array<int>" if with_ids else ""))


def complete_bin(room: int, counts: dict[int, int], lengths: list[int], nodes: int = SEARCH_NODES) -> list[int]:
    """Lengths that fill ``room`` with the least waste, larger ones first.

    ``lengths`` are the available lengths in descending order and ``counts``
    how many there are of each.  A filling is dominated if one of its lengths
    could be replaced by a larger one that is left and still fits, so a length
    that follows a larger one left out must waste less than their difference.
    A branch ends when all the pieces it may still use can't bring the waste
    under that and under the waste of the best filling known.
    """
    best: list[tuple[int, int]] = []
    least_waste = room
    visited = 0
    smallest = lengths[-1] if lengths else room + 1
    tokens_from = [*accumulate([0, *(x * counts[x] for x in reversed(lengths))])][::-1]  # in pieces of this length and smaller ones

    # Equal lengths are added as one run, so the depth is bounded by the different lengths that fit in a sequence.
    def extend(left: int, start: int, runs: list[tuple[int, int]], unused: int, limit: int) -> None:
        """``unused`` is the smallest larger length that is left, ``limit`` the waste from which a filling is dominated."""
        nonlocal best, least_waste, visited
        visited += 1
        if left < min(least_waste, limit):
            best, least_waste = runs, left
        if least_waste == 0 or left < smallest or visited > nodes:
            return
        if counts.get(left, 0) and start < len(lengths) and left <= lengths[start]:
            best, least_waste = [*runs, (left, 1)], 0
            return
        for at in range(max(start, bisect_left(lengths, -left, key=neg)), len(lengths)):
            length = lengths[at]
            undominated = min(limit, unused - length)
            for n in range(min(counts[length], left // length), 0, -1):
                if least_waste == 0 or visited > nodes or left - tokens_from[at] >= min(least_waste, limit):
                    return
                if left - n * length - tokens_from[at + 1] >= min(least_waste, undominated):
                    break  # fewer of this length would waste even more
                extend(left - n * length, at + 1, [*runs, (length, n)], length if n < counts[length] else unused, undominated)
            unused = length

    extend(room, 0, [], 2 * room + 1, room + 1)
    return [length for length, n in best for _ in range(n)]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences use each, covering every piece of ``histogram`` (length to count)."""
    counts = {length: n for length, n in histogram.items() if n}
    lengths = sorted(counts, reverse=True)
    plan = []
    while lengths:
        largest = lengths[0]
        counts[largest] -= 1
        filling = [largest, *complete_bin(capacity - largest, counts, [x for x in lengths if counts[x]])]
        counts[largest] += 1
        times = min(counts[x] // n for x, n in Counter(filling).items())
        for x in filling:
            counts[x] -= times
        plan.append((filling, times))
        lengths = [x for x in lengths if counts[x]]
    return plan


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Slots of the plan by length: first rank within the length, first sequence and offset."""
    slots, taken, sequence = [], {}, 0
    for filling, times in plan:
        for length, offset in zip(filling, accumulate([0, *filling[:-1]]), strict=True):
            rank = taken.get(length, 0)
            slots.append((length, rank, sequence, offset))
            taken[length] = rank + times
        sequence += times
    slots.sort()
    return tuple(np.array(c, np.int64) for c in zip(*slots, strict=True)) if slots else (np.zeros(0, np.int64),) * 4


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with ``sequence_id`` and ``offset``, in few sequences of at most ``capacity`` tokens.

    Repeated rows are packed as often as they occur.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer_json, capacity, doc_id, text, with_ids).write.parquet(path)
    numbered = dense_key(spark.read.parquet(path), [F.col("length"), F.col("doc_id"), F.col("piece")], "_position")
    histogram = dict(sorted(map(tuple, numbered.groupBy("length").count().collect())))
    before = dict(zip(histogram, accumulate([0, *histogram.values()]), strict=False))
    slot_length, slot_rank, slot_sequence, slot_offset = _places(plan_sequences(histogram, capacity))
    plan = spark.sparkContext.broadcast((slot_length << 44 | slot_rank, slot_rank, slot_sequence, slot_offset, before))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, position: pa.Array) -> pa.Array:
        keys, ranks, sequences, offsets, before = plan.value
        length, position = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, position))
        base = np.zeros(capacity + 1, np.int64)
        base[list(before)] = list(before.values())
        rank = position - 1 - base[length]
        slot = np.searchsorted(keys, length << 44 | rank, side="right") - 1
        found = [sequences[slot] + rank - ranks[slot], offsets[slot]] if len(keys) else [length, length]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    return numbered.withColumn("_place", place("length", "_position")).select(
        *[c for c in numbered.columns if c != "_position"], "_place.sequence_id", "_place.offset"
    )


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer())
