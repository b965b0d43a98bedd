"""A small semi-Markov conditional random field over the tokens of a short text.

A labelling is a sequence of segments: single tokens outside any entity, which
score 0, and entities of up to ``MAX_TOKENS`` tokens, which score the sum of
their features' weights for the entity's type.  Features describe the whole
span, such as its shape or the number of its digits, which labels of single
tokens can't.  Dynamic programming over segment ends gives the normalising sum
for training and the best labelling for prediction, choosing boundaries and
types together in time linear in the number of tokens.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np

MAX_TOKENS = 14
BUCKETS = 1 << 13

_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
_MARK = re.compile(r"[0-9]|@|(?<=[\[(])at(?=[\])])")
_RUNS = ((re.compile(r"[0-9]+"), "9"), (re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"(?:9[ -])+9"), "9 9"), (re.compile(r"(?:[a9][._-]?)+@"), "a@"), (re.compile(r"@(?:[a9]+[.-]?)+"), "@a"))


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of ``digits`` is right."""
    total = sum(int(d) if i % 2 == 0 else (2 * int(d)) % 10 + int(d) // 5 for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _class(char: str) -> str:
    return "9" if char.isdigit() else "a" if char.isalpha() else char if char else "^"


def _features(text: str, start: int, end: int, cue: str) -> list[int]:
    span = text[start:end]
    digits = "".join(re.findall("[0-9]", span))
    shape = span
    for pattern, to in _RUNS:
        shape = pattern.sub(to, shape)
    left, right = _class(text[start - 1 : start]), _class(text[end : end + 1])
    numbers = re.findall("[0-9]+", span)
    names = (
        "bias",
        f"shape {shape}",
        f"digits {len(digits)}",
        f"groups {' '.join(str(len(n)) for n in numbers[:6])}" if "@" not in shape else "address",
        f"luhn {len(digits) >= 12 and luhn(digits)}",
        f"bytes {len(numbers) == 4 and all(len(n) < 4 and int(n) < 256 for n in numbers)} {'.' in span}",
        f"edges {left}{_class(span[0])} {_class(span[-1])}{right}",
        f"cut {left in '9a' or right in '9a'} {text[end : end + 2].strip()[:1] in '0123456789' and bool(text[end : end + 2].strip())}",
        f"cue {cue}",
    )
    return [zlib.crc32(n.encode()) % BUCKETS for n in names]


class Segments(NamedTuple):
    """Candidate entities of a text: token bounds, character bounds and feature numbers, by last token."""

    tokens: int
    first: np.ndarray
    end: np.ndarray
    places: list[tuple[int, int]]
    features: np.ndarray


def segments(text: str) -> Segments:
    """Every span of up to ``MAX_TOKENS`` tokens that could be an entity: it holds a digit or an at sign."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    marks = np.cumsum([0, *(bool(_MARK.match(text, a)) for a, _ in tokens)])
    opens = [text[a] in "+(" or text[a].isalnum() for a, _ in tokens]
    closes = [text[b - 1].isalnum() for _, b in tokens]
    first, end, places, features = [], [], [], []
    for j in range(1, len(tokens) + 1):
        if not closes[j - 1]:
            continue
        for i in range(max(0, j - MAX_TOKENS), j):
            if opens[i] and marks[j] > marks[i]:
                a, b = tokens[i][0], tokens[j - 1][1]
                cue = text[slice(*tokens[i - 1])].lower() if i else ""
                if i > 1 and not cue.isalnum():
                    cue = text[slice(*tokens[i - 2])].lower()
                first.append(i)
                end.append(j)
                places.append((a, b))
                features.append(_features(text, a, b, cue))
    return Segments(len(tokens), np.array(first, int), np.array(end, int), places, np.array(features, int).reshape(-1, 9))


class SemiMarkovCRF:
    """Weights per entity type and feature; learned by :meth:`fit`, used by :meth:`entities`."""

    def __init__(self, types: tuple[str, ...]):
        self.types = types
        self.weights = np.zeros((len(types), BUCKETS))

    def fit(self, examples: list[tuple[str, list[tuple[int, int, str]]]], epochs: int = 6, rate: float = 0.3, decay: float = 1e-3) -> SemiMarkovCRF:
        """Raise the likelihood of each text's labelled spans by adaptive gradient steps."""
        prepared = []
        for text, spans in examples:
            s = segments(text)
            number = {place: k for k, place in enumerate(s.places)}
            if all((a, b) in number for a, b, _ in spans):
                prepared.append((s, [(self.types.index(kind), number[a, b]) for a, b, kind in spans]))
        squares = np.full_like(self.weights, 1e-2)
        for _ in range(epochs):
            for s, gold in prepared:
                if len(s.places):
                    expected = self._probabilities(s)
                    slope = -expected
                    for kind, k in gold:
                        slope[kind, k] += 1
                    step = np.zeros_like(self.weights)
                    for kind in range(len(self.types)):
                        np.add.at(step[kind], s.features, slope[kind][:, None])
                    touched = step != 0
                    step = step[touched] - decay * self.weights[touched]
                    squares[touched] += step**2
                    self.weights[touched] += rate * step / np.sqrt(squares[touched])
        return self

    def _scores(self, s: Segments) -> np.ndarray:
        return self.weights[:, s.features].sum(axis=2)

    def _probabilities(self, s: Segments) -> np.ndarray:
        """Probability of each candidate under the model, by type."""
        scores = self._scores(s)
        total = np.logaddexp.reduce(scores, axis=0)
        forward, backward = np.zeros(s.tokens + 1), np.zeros(s.tokens + 1)
        bounds = np.searchsorted(s.end, np.arange(s.tokens + 2))
        for j in range(1, s.tokens + 1):
            own = slice(bounds[j], bounds[j + 1])
            forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[s.first[own]] + total[own])])
        order = np.argsort(s.first, kind="stable")
        bounds = np.searchsorted(s.first[order], np.arange(s.tokens + 2))
        for i in range(s.tokens - 1, -1, -1):
            own = order[bounds[i] : bounds[i + 1]]
            backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[s.end[own]] + total[own])])
        return np.exp(forward[s.first] + scores + backward[s.end] - forward[-1])

    def entities(self, text: str, margin: float = 0.0) -> list[tuple[int, int, str]]:
        """Start, end and type of the entities of the best labelling; each must beat plain text by ``margin``."""
        s = segments(text)
        if not len(s.places):
            return []
        scores = self._scores(s)
        kind, score = scores.argmax(axis=0), scores.max(axis=0) - margin
        best, last = np.zeros(s.tokens + 1), np.full(s.tokens + 1, -1)
        bounds = np.searchsorted(s.end, np.arange(s.tokens + 2))
        for j in range(1, s.tokens + 1):
            best[j] = best[j - 1]
            if bounds[j] < bounds[j + 1]:
                reach = best[s.first[bounds[j] : bounds[j + 1]]] + score[bounds[j] : bounds[j + 1]]
                k = int(reach.argmax())
                if reach[k] > best[j]:
                    best[j], last[j] = reach[k], bounds[j] + k
        found, j = [], s.tokens
        while j > 0:
            if last[j] >= 0:
                found.append((*s.places[last[j]], self.types[kind[last[j]]]))
                j = s.first[last[j]]
            else:
                j -= 1
        return found[::-1]
