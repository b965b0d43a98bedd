"""Find stretches of text that repeat the same words over and over.

A run is a stretch of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods
whose words equal those one period further on, that no neighbouring word
extends, named by its smallest period.  Looping generators, broken templates
and spam leave such runs behind.

A run of period ``q`` that holds four periods covers four neighbouring points
of the grid 0, q, 2q, ..., so the grids of all periods together name every
candidate with about n log n comparisons of single words.  Each candidate is
then extended as far as it reaches.  For that the words are compressed into a
grammar, level by level: equal neighbours become one symbol with a count, then
neighbouring pairs become one symbol, chosen by the symbols alone, so that
equal stretches get equal symbols.  How far two places agree is read off the
grammar by skipping whole equal symbols, in a few steps however long the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Block, blocks, mix

MIN_WORDS = 6
MIN_REPEATS = 4
GRID_POINTS = 1 << 20  # grid points looked at together

_BLOCK, _LEFT, _RIGHT, _BORDER = (np.uint64(k) for k in (0x9E6C63D0676A9A99, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))


class Grammar:
    """Symbols of every level in one row of arrays; level 0 is the sequence itself.

    ``up`` is the symbol of the next level that starts at a symbol (or -1),
    ``down`` the first symbol that it replaced, and ``left`` the number of equal
    symbols from here on.  The sequence must end with a symbol found nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        parts, first, down, seed = [], 0, np.full(len(symbols), -1), 0
        while True:
            n = len(symbols)
            start = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            length = np.diff(start, append=n)
            left = np.repeat(start + length, length) - np.arange(n)
            up = np.full(n, -1)
            parts.append((symbols, up, down, left))
            if n <= 2:
                break
            block = np.where(length > 1, mix(symbols[start] * _BLOCK + length.astype(np.uint64)), symbols[start])
            seed += 1
            side = mix(block + np.uint64(seed)) & np.uint64(1)
            second = np.concatenate([[False], side[1:] > side[:-1]])
            kept = np.flatnonzero(~second)
            paired = np.append(second[1:], False)[kept]
            after = block[np.minimum(kept + 1, len(block) - 1)]
            symbols = np.where(paired, mix(block[kept] * _LEFT + mix(after ^ _RIGHT)), block[kept])
            up[start[kept]] = first + n + np.arange(len(kept))
            down = first + start[kept]
            first += n
        self.symbols, self.up, self.down, self.left = (np.concatenate(p) for p in zip(*parts))

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for each pair of different places."""
        reach, open_, at, to = np.zeros(len(a), np.int64), np.arange(len(a)), a, b
        while len(open_):
            above, above_to = self.up[at], self.up[to]
            rise = (above >= 0) & (above_to >= 0) & (self.symbols[above] == self.symbols[above_to])
            same = self.symbols[at] == self.symbols[to]
            step = np.minimum(self.left[at], self.left[to])
            done = ~rise & ~same & (self.down[at] < 0)
            reach[open_[done]] = (at - a[open_])[done]
            at, to = (np.where(rise, u, np.where(same, x + step, self.down[x]))[~done] for u, x in ((above, at), (above_to, to)))
            open_ = open_[~done]
        return reach


def _candidates(words: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, place and period of the grid points where a run may pass; text ``t`` has the words from ``first[t]`` on."""
    periods = size // MIN_REPEATS
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(periods.sum()) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (size[text] - 1) // period - MIN_REPEATS + 2
    total = np.concatenate([[0], np.cumsum(points)])
    at = 0
    while at < len(text):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + GRID_POINTS, side="right")) - 1)
        n = points[at:stop]
        of, q = np.repeat(text[at:stop], n), np.repeat(period[at:stop], n)
        i = first[of] + (np.arange(len(of)) - np.repeat(total[at:stop] - total[at], n)) * q
        # A run through the grid point repeats every word of the next two periods; three of them are tried.
        for offset, repeats in ((0, MIN_REPEATS - 1), (1, MIN_REPEATS - 2), (2, MIN_REPEATS - 2)):
            for k in range(repeats):
                here = i + (offset * q) // 2 + k * q if offset else i + k * q
                equal = words[here] == words[here + q]
                i, q, of = i[equal], q[equal], of[equal]
        yield of, i, q
        at = stop


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of every run; text ``t`` is ``words[offsets[t]:offsets[t + 1]]``."""
    size = np.diff(offsets)
    found = list(_candidates(words, offsets[:-1], size))
    text, place, period = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3))
    if not len(text):
        return (np.zeros(0, np.int64),) * 4
    # Only texts with candidates enter the grammar, each between two borders that equal nothing.
    has, own = np.unique(text, return_inverse=True)
    lengths = size[has]
    start = np.cumsum(lengths + 1) - lengths
    borders = mix(_BORDER + np.arange(len(has) + 1, dtype=np.uint64))
    sequence = np.empty(int((lengths + 1).sum()) + 1, np.uint64)
    sequence[np.append(start - 1, len(sequence) - 1)] = borders
    inner = np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    sequence[inner] = words[np.repeat(offsets[has] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
    i = place - offsets[text] + start[own]

    forward = Grammar(sequence)
    # Inside one repeated word every grid point would lead to the same run; its first word is enough.
    alone = np.where(period == 1, sequence[i] != sequence[i - 1], forward.left[i] <= (MIN_REPEATS - 1) * period)
    i, period, text, own = i[alone], period[alone], text[alone], own[alone]
    end = i + period + forward.agreement(i, i + period)
    del forward
    last = len(sequence)
    begin = i - Grammar(sequence[::-1]).agreement(last - i, last - i - period)
    long = end - begin >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    text, begin, end, period, own = text[long], begin[long], end[long], period[long], own[long]
    # The same stretch also repeats at multiples of its smallest period.
    order = np.lexsort((period, end, begin))
    text, begin, end, period, own = (x[order] for x in (text, begin, end, period, own))
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    text, begin, end, period, own = (x[new] for x in (text, begin, end, period, own))
    order = np.lexsort((period, begin))
    return text[order], (begin - start[own])[order], (end - begin)[order], period[order]


def _collapse(text: bytes, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    words = text.split()
    if len(start):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def _block_rows(block: Block, ids: pa.Array) -> pa.RecordBatch:
    text, *fields = find_runs(block.word_hashes, block.word_offsets)
    at = np.searchsorted(text, np.arange(len(block) + 1))
    data = block.data.tobytes()
    kept = [
        _collapse(data[block.offsets[t] : block.offsets[t + 1]], *(f[at[t] : at[t + 1]] for f in fields)) for t in range(len(block))
    ]
    runs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], names=["start", "length", "period"])
    columns = [ids.slice(block.first_row, len(block)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs), pa.array(kept, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row.

    ``runs`` lists start, length and period in words, by start then period.
    ``collapsed`` is the text with one period left of every run, its words
    joined by single spaces.  A null or empty text has no runs and collapses
    to an empty one.  Rows are independent: repeated ids are kept apart, and
    other columns of ``docs`` play no part.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield _block_rows(block, batch.column(0))

    kind = source.schema["id"].dataType.simpleString()
    made = source.mapInArrow(rows, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return made.withColumnRenamed("id", doc_id)
