"""Near-duplicate passages inside longer texts, found by compact windows.

Every run of `LEAST` neighbouring word 5-grams has a smallest hash.  The range over which
one hash stays smallest is a compact window, a node of the Cartesian tree over the hashes:
it stands for all runs in it, which share that signature.  The nodes that span `LEAST` or more
are the minima of a sliding window, so the small rest of the tree is never built.  Windows
of equal signature meet in one task, with the words around.  There, equal passages are found
among all of them by hashes, as are those that differ in one or two neighbouring words; other
near matches are looked for among all of a few texts, and among neighbours in sorted order of many.
Last, all pairs of texts that are still apart are compared if they have enough 5-grams in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.graphs import components, local_roots, written
from fleetlake.llm.words import ALNUM, find_words, mix, pieces, shingles

GRAM = 5
#: 5-grams of a passage of 50 words.
LEAST = 46
#: Words kept around a signature: all runs that hold it lie within.
AROUND = LEAST - 1 + GRAM + LEAST - 1
#: 5-grams around a signature, and how far inserted or deleted words can move one at a similarity of 0.75.
PLACES = AROUND - GRAM + 1
DRIFT = PLACES // 4
HASHES = 2
#: Words of a passage.
SPAN = LEAST + GRAM - 1
#: Of up to FEW texts with a signature, each is compared with each other one for near matches; of more texts, those
#: that differ in one or two neighbouring words are found by hashes, others among neighbours in sorted order and then
#: among all pairs that nothing connects by then.
FEW = 8
STEPS = (1, 2, 4)
#: 5-grams that two texts share in a passage, at least: 0.75 of all that both have there, one of them `LEAST` or more.
MATCHED = ceil(LEAST * 3 / 4)
#: Entries whose 5-grams are indexed together, if no signature has more, and pairs looked at in one step, about.
TOGETHER, PAIRS = 5_000, 200_000
#: A random number for each word byte at each place.
_WORD_CODE = mix(np.arange(1, AROUND * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(AROUND, 256)
_PLACE = np.uint64((1 << 24) - 1)
_SLOTS = 1 << 16
_ENTRY = np.dtype([("signature", "<u8"), ("node", "<i8"), ("at", "<i4"), ("words", "u1", AROUND)])


def compact_windows(texts: pa.Array) -> np.ndarray:
    """An entry for each place of each different text whose hash is the smallest of `LEAST` 5-grams."""
    words = find_words(texts, ALNUM)
    grams, first = shingles(words, GRAM)
    node = _ids(words.hashes, words.first, grams, first)
    rows = np.unique(node, return_index=True)[1]
    rows = rows[np.diff(first)[rows] >= LEAST]
    if not len(rows):
        return np.zeros(0, _ENTRY)
    runs = np.diff(first)[rows] - LEAST + 1
    start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first[:-1][rows], runs)
    owner = np.repeat(rows, runs)
    # One byte for each word, 0 beyond the ends of its text.
    gap = AROUND
    line = np.zeros(len(words.hashes) + gap * (len(words.first) + 1), np.uint8)
    line[np.arange(len(words.hashes)) + gap * (words.owners() + 1)] = (words.hashes >> np.uint64(17)).astype(np.uint8) | np.uint8(1)
    out = []
    for k in range(HASHES):
        value = mix(grams ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) & (1 << 64) - 1))
        # The low bits hold the place, so that the first of equal hashes is the smallest.
        low, width = value & ~_PLACE | np.arange(len(value), dtype=np.uint64) & _PLACE, 1
        while width < LEAST:  # smallest of `width` values from each place on
            step = min(width, LEAST - width)
            low, width = np.minimum(low[: len(low) - step], low[step:]), width + step
        at = start + (((low[start] & _PLACE).astype(np.int64) - start) & int(_PLACE))
        new = np.ones(len(at), bool)
        new[1:] = at[1:] != at[:-1]
        at, who = at[new], owner[new]
        found = np.zeros(len(at), _ENTRY)
        found["signature"], found["node"], found["at"] = value[at], node[who], at - first[who]
        place = found["at"] + words.first[who] + gap * (who + 1) - (LEAST - 1)
        found["words"] = line[place[:, None] + np.arange(AROUND)]
        out.append(found)
    return np.concatenate(out)


def combine(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry of each group with the same signature and words around, and the passages (node, other, start, end) of the rest.

    Texts that are equal all around a signature share everything there, so one of them is
    enough to find what others share with it.
    """
    padded = np.zeros((len(entries), -(-AROUND // 8) * 8), np.uint8)
    padded[:, :AROUND] = entries["words"]
    key = entries["signature"].copy()
    for lane in padded.view(np.uint64).T:
        key = mix(key ^ lane)
    _, chosen, group = np.unique(key, return_index=True, return_inverse=True)
    lead = entries["node"][chosen[group]]
    twin = np.flatnonzero(entries["node"] != lead)
    inside = entries["words"][twin] != 0
    start = entries["at"][twin] - (LEAST - 1) + inside.argmax(axis=1)
    one_side = np.stack([entries["node"][twin], lead[twin], start, start + inside.sum(axis=1)])
    _, once = np.unique(group[twin], return_index=True)  # the chosen entry has the same words at its own place
    pick = chosen[group[twin[once]]]
    start = entries["at"][pick] - (LEAST - 1) + inside[once].argmax(axis=1)
    other_side = np.stack([entries["node"][pick], entries["node"][twin[once]], start, start + inside[once].sum(axis=1)])
    return entries[chosen], np.concatenate([one_side, other_side], axis=1).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_ids(piece) for piece in pieces(batch["text"])]
        count, node = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(count), pa.array(node)], ["key", "n_words", "node"])


def _deal(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                entries, found = combine(compact_windows(piece))
                bucket = ((entries["signature"] >> np.uint64(7)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                entries, bucket = entries[order], bucket[order]
                cut = np.searchsorted(bucket, np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(cut))
                packed = [entries[cut[k] : cut[k + 1]].tobytes() for k in full]
                # What is found already goes along, spread evenly.
                known = [np.ascontiguousarray(found[:, k :: len(full)]).tobytes() for k in range(len(full))]
                yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(packed, pa.binary()), pa.array(known, pa.binary())], ["bucket", "entries", "found"])

    return run


def _gram_codes(words: np.ndarray) -> np.ndarray:
    """A number for each 5-gram of the words around a signature, 0 where one of its words is missing."""
    code, whole = np.zeros((len(words), PLACES), np.uint64), np.ones((len(words), PLACES), bool)
    for k in range(GRAM):
        code = code << np.uint64(8) | words[:, k : k + PLACES]
        whole &= words[:, k : k + PLACES] != 0
    return ((mix(code) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)) * whole


def alike(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words around equal signatures: whether they share a passage, and the words (start, end) it spans on each side.

    The 5-grams of both sides are matched one to one wherever they stand, so words may be inserted,
    deleted or changed.  A passage holds the signature, begins and ends with a matched 5-gram, has 50
    words or more on one side, and its matches are 0.75 or more of all 5-grams of both sides.
    """
    left, right, middle = _gram_codes(a), _gram_codes(b), LEAST - 1
    free, partner = right != 0, np.full(left.shape, -1, np.int16)
    for shift in sorted(range(-DRIFT, DRIFT + 1), key=abs):
        here = slice(max(0, -shift), PLACES - max(0, shift))
        there = slice(here.start + shift, here.stop + shift)
        same = (left[:, here] == right[:, there]) & free[:, there] & (partner[:, here] < 0)
        np.copyto(partner[:, here], np.arange(there.start, there.stop, dtype=np.int16), where=same)
        free[:, there] &= ~same
    rows = np.flatnonzero(((partner >= 0).sum(axis=1) >= 3 * LEAST // 4) & (partner[:, middle] == middle))
    ok, spans = np.zeros(len(a), bool), np.zeros((2, 2, len(a)), np.int64)

    def outward(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the signature to each place: steps on the other side, and what matches leave over at 0.75; `side` has distances."""
        hit = side > -PLACES
        reach = np.maximum.accumulate(np.maximum(side, 0), axis=1)
        spare = 7 * np.cumsum(hit, axis=1, dtype=np.int16) - 3 * (np.arange(1, side.shape[1] + 1, dtype=np.int16) + reach + 1)
        return reach, np.where(hit, spare, np.int16(-9999)).astype(np.int16)

    found = partner[rows]
    after, more = outward(np.where(found >= 0, found - middle, -PLACES)[:, middle:].astype(np.int16))
    before, less = outward(np.where(found >= 0, middle - found, -PLACES)[:, middle::-1].astype(np.int16))
    step = np.arange(middle + 1, dtype=np.int16)
    for k in range(middle + 1):  # places before the signature where a passage can begin
        # The signature counts on both sides of itself: 7 - 3 * 2 too much.
        fits = (more + less[:, k : k + 1] >= 1) & ((step + k + 1 >= LEAST) | (after + before[:, k : k + 1] + 1 >= LEAST))
        hit = np.flatnonzero(fits.any(axis=1))
        last = middle - fits[hit, ::-1].argmax(axis=1)
        at = rows[hit]
        ok[at] = True
        spans[0, :, at] = np.maximum(spans[0, :, at], np.stack([np.full(len(hit), k), before[hit, k]], axis=1))
        spans[1, :, at] = np.maximum(spans[1, :, at], np.stack([last, after[hit, last]], axis=1))
    return ok, middle - spans[0], middle + spans[1] + GRAM


def equal_runs(entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place around the signature: entries whose `SPAN` words from there on another text has, too, and one such text.

    Every entry is compared with all others at once, by hashes of its words, whatever their number.
    `entries` are sorted by node.
    """
    words, node = np.ascontiguousarray(entries["words"].T), entries["node"]
    total, blanks = mix(entries["signature"]), np.zeros(len(entries), np.int16)
    for k in range(AROUND):
        total += _WORD_CODE[k][words[k]]
        blanks += words[k] == 0
        if k >= SPAN:
            total -= _WORD_CODE[k - SPAN][words[k - SPAN]]
            blanks -= words[k - SPAN] == 0
        if k < SPAN - 1:
            continue
        rows = np.flatnonzero(blanks == 0)
        rows = rows[np.argsort(total[rows], kind="stable")]
        new = np.ones(len(rows), bool)
        new[1:] = total[rows[1:]] != total[rows[:-1]]
        begin = np.flatnonzero(new)
        lowest, highest = node[rows[begin]], node[rows[np.append(begin[1:], len(rows))[: len(begin)] - 1]]
        group = np.cumsum(new) - 1
        hit = (lowest != highest)[group]
        yield k - SPAN + 1, rows[hit], lowest[group[hit]]


class Links:
    """Links between texts, kept as the smallest text that each is connected to, however many are added."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = np.unique(nodes)
        self.root = np.arange(len(self.nodes))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.root[np.searchsorted(self.nodes, a)], self.root[np.searchsorted(self.nodes, b)]
        apart = a != b
        if apart.any():
            joined, root = local_roots(a[apart], b[apart])
            new = np.arange(len(self.nodes))
            new[joined] = root
            self.root = new[self.root]

    def of(self, nodes: np.ndarray) -> np.ndarray:
        return self.nodes[self.root[np.searchsorted(self.nodes, nodes)]]


def runs_but_for_a_word(entries: np.ndarray, links: Links) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like `equal_runs`, for `SPAN` words that are equal but for one or two neighbouring words in the same places.

    The hashes leave those words out, so texts that differ only there meet whatever their number.
    Only texts that `links` does not connect yet are looked at; the caller adds what it gets.
    """
    words, node, middle = np.ascontiguousarray(entries["words"].T), entries["node"], LEAST - 1
    total, blanks = np.zeros((AROUND + 1, len(entries)), np.uint64), np.zeros((AROUND + 1, len(entries)), np.uint8)
    total[0] = mix(entries["signature"])
    for k in range(AROUND):
        total[k + 1] = total[k] + _WORD_CODE[k][words[k]]
        blanks[k + 1] = blanks[k] + (words[k] == 0)
    at = np.searchsorted(links.nodes, node)

    def apart(rows: np.ndarray, start: int, end: int, out: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose words from start to end, but for two at `out`, a text not connected to them has, too; and one text with these words."""
        rows = rows[blanks[end, rows] == blanks[start, rows]]
        key = total[end, rows] - total[start, rows] - total[out + 2, rows] + total[out, rows] + total[0, rows]
        order = np.argsort(key)
        key, rows = key[order], rows[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        begin = np.flatnonzero(new)
        if not len(begin):
            return rows, node[rows]
        root = links.root[at[rows]]
        several = np.minimum.reduceat(root, begin) != np.maximum.reduceat(root, begin)
        count = np.diff(np.append(begin, len(key)))
        several = np.repeat(several, count)
        return rows[several], np.repeat(node[rows[begin]], count)[several]

    # Leaving out two words also finds what differs in one.  A 5-gram at either end stays whole, as does the signature.
    for out in (*range(GRAM, middle - 1), *range(middle + GRAM, AROUND - GRAM - 1)):
        first, last = min(middle, out - GRAM), max(middle + GRAM, out + 2 + GRAM)
        rows = apart(np.arange(len(node)), first, last, out)[0]  # every run around `out` has these words
        for start in range(max(0, last - SPAN), min(first, AROUND - SPAN) + 1):
            if not len(rows):
                break
            hit, other = apart(rows, start, start + SPAN, out)
            if len(hit):
                yield start, hit, other


def dense(slots: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether entry b has a long and a close passage around the signature, judged by which of its 5-grams are anywhere in entry a.

    A long one has `LEAST` 5-grams, 0.75 of them shared, a close one `MATCHED`, 6/7 of them shared.  Of every pair that is
    `alike`, one has a long passage and the other a close one.  `slots` has a number for each 5-gram of each entry.
    """
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    mark, hit = np.zeros(_SLOTS + 1, bool), np.zeros((len(a), PLACES), bool)
    begin = np.flatnonzero(np.diff(a, prepend=-1))
    for k, end in zip(begin.tolist(), [*begin[1:].tolist(), len(a)]):
        mark[slots[a[k]]] = True
        mark[_SLOTS] = False  # a missing word
        hit[k:end] = mark[slots[b[k:end]]]
        mark[slots[a[k]]] = False
    out = np.empty((2, len(a)), bool)
    for k, (least, cost) in enumerate(((LEAST, 3), (MATCHED, 6))):
        spare = np.cumsum(np.where(hit, np.int16(1), np.int16(-cost)), axis=1, dtype=np.int16)
        # The best end at each place from the signature on, or after it; a passage begins at the signature or before.
        ends = np.maximum.accumulate(np.where(hit, spare, np.int16(-9999))[:, : LEAST - 2 : -1], axis=1)[:, ::-1]
        first = np.maximum(np.arange(LEAST) + least - LEAST, 0)
        out[k, order] = (hit[:, :LEAST] & (ends[:, first] >= spare[:, :LEAST] - 1)).any(axis=1)
    return out[0], out[1]


def pairs_apart(entries: np.ndarray, links: Links) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of entries with a signature in common that can be `alike` and whose texts `links` does not connect.

    Such a pair has `MATCHED` 5-grams in common.  So if each entry leaves out all but that many of its 5-grams, less one, the
    most frequent ones, two such entries still share one.  The caller adds the links that it finds between two steps.
    """
    at = np.searchsorted(links.nodes, entries["node"])
    codes = _gram_codes(entries["words"])
    slots = np.where(codes == 0, _SLOTS, codes % _SLOTS).astype(np.int32)
    codes = codes.ravel()
    found = np.flatnonzero(codes)
    row, gram = (found // PLACES).astype(np.int32), mix(entries["signature"][found // PLACES] ^ mix(codes[found].astype(np.uint64)))
    # A 5-gram that an entry has twice counts as two different ones.
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
    here = np.arange(len(row))
    gram += (here - np.maximum.accumulate(np.where(new, here, 0))).astype(np.uint64)
    _, gram, many = np.unique(gram, return_inverse=True, return_counts=True)
    order = np.lexsort((gram, many[gram], row))
    row, gram = row[order], gram[order]
    whole = np.bincount(row, minlength=len(entries))
    keep = (here - (np.cumsum(whole) - whole)[row] <= whole[row] - MATCHED) & (many[gram] > 1)
    row, gram = row[keep], gram[keep]
    # Within a 5-gram, small connected groups come before large ones, and each entry meets those of the groups behind its own.
    root = links.root[at]
    place = np.argsort(np.argsort(np.bincount(root, minlength=len(links.nodes)), kind="stable"))[root]
    order = np.lexsort((place[row], gram))
    row, gram = row[order], gram[order]
    own = gram * len(links.nodes) + place[row]
    behind = np.searchsorted(own, own, side="right")
    n = np.searchsorted(gram, gram, side="right") - behind
    first = np.flatnonzero(n)
    first = first[np.argsort(row[first], kind="stable")]
    upto, begin = np.cumsum(n[first]), 0
    while begin < len(first):
        done = upto[begin - 1] if begin else 0
        end = max(np.searchsorted(upto, done + PAIRS), begin + 1)
        end = np.searchsorted(row[first], row[first[end - 1]], side="right") if end < len(first) else len(first)
        part = first[begin:end]
        other = np.arange(n[part].sum()) - np.repeat(upto[begin:end] - n[part] - done, n[part]) + np.repeat(behind[part], n[part])
        a, b = np.repeat(row[part], n[part]), row[other]
        apart = links.root[at[a]] != links.root[at[b]]
        a, b = np.divmod(np.unique(a[apart].astype(np.int64) * len(entries) + b[apart]), len(entries))
        (long_b, close_b), (long_a, close_a) = dense(slots, a, b), dense(slots, b, a)
        likely = long_a & close_b | long_b & close_a
        yield a[likely], b[likely]
        begin = end


def _compare(rows: pa.Table) -> pa.Table:
    """Passages that texts share, for all windows of equal signature: one range for each window, and a text it leads to."""
    known = np.concatenate([np.frombuffer(x.as_py(), np.int64).reshape(4, -1) for x in rows["found"]], axis=1)
    entries = np.concatenate([np.frombuffer(x.as_py(), _ENTRY) for x in rows["entries"]])
    entries = entries[np.lexsort((entries["node"], entries["signature"]))]
    same = entries["signature"][1:] == entries["signature"][:-1]
    entries = entries[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    entries = entries[np.argsort(entries["node"], kind="stable")]
    node = entries["node"]
    low, high = np.full(len(entries), AROUND), np.zeros(len(entries), np.int64)
    links = Links(node)
    for start, hit, other in equal_runs(entries):
        low[hit], high[hit] = np.minimum(low[hit], start), start + SPAN
        links.add(node[hit], other)

    def match(a: np.ndarray, b: np.ndarray, apart: bool = False) -> None:
        """Compares entries pair by pair; with `apart`, only those of texts that nothing connects by then."""
        for k in range(0, len(a), 2000):  # what fits a processor's cache
            x, y = a[k : k + 2000], b[k : k + 2000]
            if apart:
                new = links.of(node[x]) != links.of(node[y])
                x, y = x[new], y[new]
            ok, start, end = alike(entries["words"][x], entries["words"][y])
            x, y = x[ok], y[ok]
            for side_rows, begins, ends in zip((x, y), start[:, ok], end[:, ok]):
                np.minimum.at(low, side_rows, begins)
                np.maximum.at(high, side_rows, ends)
            links.add(node[x], node[y])

    middle = LEAST - 1
    _, group, many = np.unique(entries["signature"], return_inverse=True, return_counts=True)
    crowded = many[group] > FEW
    for side in (entries["words"][:, middle:], entries["words"][:, middle - 1 :: -1]):
        # Near matches: sorted by the words behind (or before) the signature, the best partners are neighbours.
        text = np.ascontiguousarray(side).view(f"S{side.shape[1]}").ravel()
        order = np.lexsort((text, entries["signature"]))
        for step in range(1, FEW):
            a, b = order[:-step], order[step:]
            pair = (~crowded[a] | (step in STEPS)) & (entries["signature"][a] == entries["signature"][b]) & (node[a] != node[b])
            a, b = a[pair], b[pair]
            match(a, b)
    crowd = np.flatnonzero(crowded)
    for start, hit, other in runs_but_for_a_word(entries[crowd], links):
        hit = crowd[hit]
        low[hit], high[hit] = np.minimum(low[hit], start), np.maximum(high[hit], start + SPAN)
        links.add(node[hit], other)
    # What is still apart is compared wherever it can be alike, so no link is lost.
    crowd = crowd[np.argsort(group[crowd], kind="stable")]
    ends = np.flatnonzero(np.diff(group[crowd], append=-1)) + 1
    begin = 0
    for end, after in zip(ends, [*ends[1:], np.inf]):
        if after - begin > TOGETHER:  # groups that are looked at together
            rows = crowd[begin:end]
            for a, b in pairs_apart(entries[rows], links):
                match(rows[a], rows[b], apart=True)
            begin = end
    hit = np.flatnonzero(high)
    at = entries["at"][hit] - middle
    other = links.of(node[hit])
    found = np.stack([node[hit], other, at + low[hit], at + high[hit]])
    out = np.unique(np.concatenate([found, known], axis=1), axis=1)
    return pa.table(dict(zip(("node", "other", "start", "end"), out)))


def text_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word counts and ids of the texts: equal for equal word sequences."""
    words = find_words(texts, ALNUM)
    grams, first = shingles(words, GRAM)
    return words.counts(), _ids(words.hashes, words.first, grams, first)


def _ids(hashes: np.ndarray, first: np.ndarray, grams: np.ndarray, gram_first: np.ndarray) -> np.ndarray:
    def sums(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(x), dtype=np.uint64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    return mix(mix(sums(hashes, first)) + sums(grams, gram_first)).view(np.int64)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that share a passage of 50 words or more with another one.

    Returns (key, group, n_words, passages): `group` is the smallest key that shared passages
    lead to, `passages` the merged word ranges (start, end) that another document has, too, word for word or
    at a similarity of 0.75 of the 5-grams.  Words are runs of letters, digits and non-ASCII
    characters.  Every word-for-word passage is found.  A near one is found if both texts have
    a signature in common there.  Where more than FEW texts have it, that holds for texts that nothing else connects: `group`
    is complete, but `passages` can lack a near one with inserted, deleted or several changed words.
    A passage that a text repeats itself may count at one of its places only.
    Rows of equal texts share their whole text.  Shorter, empty and null texts
    are never returned.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["key"]]).add("n_words", T.LongType()).add("node", T.LongType())
    sized = written(rows.mapInArrow(_measure, schema).where(F.col("n_words") >= LEAST + GRAM - 1), "texts")
    total = sized.agg(F.sum("n_words")).first()[0] or 0
    buckets = ceil(total * HASHES * 2 / LEAST * _ENTRY.itemsize / (8 << 20)) or 1
    entries = rows.select("text").mapInArrow(_deal(buckets), "bucket int, entries binary, found binary")
    shared = written(entries.groupBy("bucket").applyInArrow(_compare, "node long, other long, start long, end long"), "passages")

    copies = sized.groupBy("node").agg(F.count("*").alias("copies"), F.min("key").alias("key"), F.first("n_words").alias("n_words"))
    spans = shared.groupBy("node").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    begin = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def merge(done, s):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]), joined).otherwise(F.concat(done, F.array(s)))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    found = copies.join(spans, "node", "left").where("copies > 1 or spans is not null").join(components(shared.select(F.col("node").alias("a"), F.col("other").alias("b")), shared.count()), "node", "left")
    found = found.select("node", "key", F.coalesce("root", "node").alias("root"), F.when(F.col("copies") > 1, whole).otherwise(F.aggregate("spans", begin, merge)).alias("passages"))
    lowest = found.groupBy("root").agg(F.min("key").alias("group"))
    found = found.drop("key").join(lowest, "root").drop("root")
    return sized.join(found, "node").select(F.col("key").alias(key), "group", "n_words", "passages")
