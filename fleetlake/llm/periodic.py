"""Periodic runs: stretches of a text whose words repeat with a fixed period.

Every run holds a Lyndon word as long as its period: one that is smaller than all its own
suffixes, in one of two opposite orders of the words.  Sorting suffixes into groups by the
first phase of Baier's method gives the longest Lyndon word at each place in either order.  Each
is then compared with the words that follow and precede it, which shows how far the run goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import SPACED, Words, find_words, pieces, shingles, text_bytes

#: Runs are this many words or more, and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
_GRAM = LEAST_WORDS - 1
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of `letters`.

    Letters count from 1.  A 0 ends a sequence; the first entry has to be one.  Groups hold the places that
    start with the same Lyndon word.  They are taken from the greatest down: each member extends the word of
    the nearest place to its left that is still waiting, and that place moves to a new group just above its own.
    """
    letters = np.asarray(letters, np.int64)
    order = np.argsort(letters, kind="stable")
    top = int(letters.max(initial=0))
    bounds = np.searchsorted(letters[order], np.arange(1, top + 2)).tolist()
    order = order.tolist()
    members: list[list[int]] = [[]] + [order[a:b] for a, b in zip(bounds, bounds[1:])]
    size = [0] + [1] * top
    below, above = list(range(-1, top)), list(range(1, top + 2))
    group, waiting = letters.tolist(), list(range(len(letters)))
    now = top
    while now > 0:
        mine = [i for i in members[now] if group[i] == now]
        members[now] = []
        for i in mine:
            waiting[i] = i - 1
        grown: dict[int, int] = {}
        for i in mine:
            at = i - 1
            while (to := waiting[at]) != at:
                waiting[at] = waiting[to]
                at = to
            waiting[i] = at
            if group[at]:
                grown[at] = grown.get(at, 0) + 1
        if grown:
            step, last, made = size[now], 0, {}
            for at, times in sorted(grown.items(), key=lambda x: -x[1]) if len(mine) > len(grown) else grown.items():
                if times != last:
                    last, made = times, {}
                old = group[at]
                new = made.get(old)
                if new is None:
                    new = made[old] = len(members)
                    members.append([])
                    size.append(size[old] + times * step)
                    over = above[old]
                    below.append(old)
                    above.append(over)
                    above[old] = new
                    if over < len(below):
                        below[over] = new
                group[at] = new
                members[new].append(at)
        now = below[now]
    return np.array(size)[group]


class _Matches:
    """How far the letters at two places agree, forwards or backwards.

    Each level names all stretches of twice the length, equal stretches alike.
    """

    def __init__(self, letters: np.ndarray, longest: int) -> None:
        ends = letters == 0
        names = np.where(ends, letters.max(initial=0) + np.cumsum(ends), letters)
        self.levels = [names]
        while 2 << len(self.levels) <= 2 * longest:
            half = 1 << len(self.levels) - 1
            pairs = names[:-half] * (names.max() + 1) + names[half:] if len(names) > half else names[:0]
            names = np.unique(pairs, return_inverse=True)[1]
            self.levels.append(names)

    def agree(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """Letters that agree from places a and b (a < b) on, or with `back` those just before them."""
        a, b, n = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            names, width = self.levels[k], 1 << k
            for _ in range(2 if k == len(self.levels) - 1 else 1):
                x, y = (a - width, b - width) if back else (a, b)
                fits = (x >= 0) & (y < len(names))
                same = np.zeros(len(a), bool)
                same[fits] = names[x[fits]] == names[y[fits]]
                step = np.where(same, width, 0)
                a, b, n = (a - step, b - step, n + step) if back else (a + step, b + step, n + step)
        return n


def letter_runs(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in `letters`, by start, then period.  A 0 begins each sequence."""
    ends = np.flatnonzero(np.append(letters, 0) == 0)
    longest = int(np.diff(ends).max(initial=1)) - 1
    if longest < LEAST_WORDS:
        return (np.zeros(0, np.int64),) * 3
    matches, found = _Matches(letters, longest), []
    for ordered in (letters, np.where(letters > 0, letters.max() + 1 - letters, 0)):
        period = lyndon_lengths(ordered)
        at = np.flatnonzero((period > 0) & (np.arange(len(letters)) + period < len(letters)))
        at = at[letters[at] == letters[at + period[at]]]
        period = period[at]
        before = matches.agree(at, at + period, back=True)
        length = before + period + matches.agree(at, at + period)
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([at - before, period, length])[:, enough])
    start, period, length = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, length, period


def _suspects(words: Words) -> np.ndarray:
    """Which words may be in a run: those in a group of five words that their text holds twice.

    All groups of five in a run do, since it has four periods or more.
    """
    grams, first = shingles(words, _GRAM)
    key = grams ^ np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    short = words.counts() < _GRAM
    twice[first[:-1][short & (np.diff(first) > 0)]] = False
    at = np.flatnonzero(twice)
    at += np.repeat(words.first[:-1] - first[:-1], np.diff(first))[at]
    held = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(held, at, 1)
    np.add.at(held, at + _GRAM, -1)
    return np.cumsum(held)[:-1] > 0


def _word_array(texts: pa.Array, words: Words) -> pa.Array:
    """The words themselves, as an Arrow array."""
    data, _ = text_bytes(texts)
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes)
    letters = data[np.arange(int(sizes.sum())) + np.repeat(words.starts - ends + sizes, sizes)]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(letters))


def _repeats(texts: pa.Array) -> pa.StructArray:
    """For each text its number of words, its runs, and the words left when each run keeps one period."""
    words = find_words(texts, SPACED)
    spelled, counts = _word_array(texts, words), words.counts()
    suspect = _suspects(words)
    begins = suspect.copy()
    begins[1:] &= ~suspect[:-1]
    begins[words.first[:-1][counts > 0]] |= suspect[words.first[:-1][counts > 0]]
    at = np.flatnonzero(suspect)
    # The suspects one after another, with a 0 before each stretch of neighbours of one text.
    place = np.arange(len(at)) + np.cumsum(begins[at])
    letters = np.zeros(len(at) + int(begins.sum()), np.int64)
    letters[place] = np.asarray(spelled.take(pa.array(at)).dictionary_encode().indices) + 1
    start, length, period = letter_runs(letters)
    start = at[np.searchsorted(place, start)]

    owner = np.searchsorted(words.first, start, side="right") - 1
    dropped = np.zeros(len(spelled) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[words.first]
    lines = pa.ListArray.from_arrays(pa.array(left, pa.int32()), spelled.filter(pa.array(kept)))
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - words.first[owner], length, period)], fields=list(_RUN))
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pc.binary_join(lines, " ")],
        ["n_words", "runs", "collapsed"],
    )


def _find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        found = [_repeats(piece) for piece in pieces(batch)]
        yield pa.concat_arrays(found) if found else _repeats(batch)


def find_repeats(docs: DataFrame, text: str = "text", repeats: str = "repeats") -> DataFrame:
    """`docs` with a struct column (n_words, runs, collapsed).

    Words are what white space separates.  A run is a stretch of at least six words and four periods that goes on
    repeating as far as it can; its period is the smallest.  `runs` holds (start, length, period) in words, by start, then
    period.  `collapsed` is the text with single spaces in which each run keeps its first period only.  Null and empty texts have
    no words and no runs, and collapse to an empty text.  An existing column named `repeats` is replaced.
    """
    kind = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
    return docs.withColumn(repeats, F.arrow_udf(_find, kind).asNondeterministic()(F.col(text)))
