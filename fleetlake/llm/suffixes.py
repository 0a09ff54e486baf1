"""Benchmark decontamination with suffix arrays over the training text.

Each task cuts its documents into pieces of a few megabytes and builds a suffix
array of each piece's words.  Every suffix of every test item is looked up in it by
binary search, which gives the longest verbatim match and all its locations.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import find_words, pieces
from fleetlake.session import checkpoint_dir

FOUND = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>, longest: struct<start: int, words: int, item: string>>"
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
        ("longest", pa.struct([("start", pa.int32()), ("words", pa.int32()), ("item", pa.string())])),
    ]
)


class TestSuffixes:
    """Suffixes of test items that are long enough to hold a window."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int) -> None:
        words = find_words(texts)
        count = words.counts()
        self.ids = np.array(ids, dtype=object)
        self.vocabulary, ranks = np.unique(words.hashes, return_inverse=True)
        self.words = np.append(ranks + 1, 0)  # 0 ends a search
        item = words.owners()
        left = np.repeat(words.first[1:], count) - np.arange(len(item))
        need = np.minimum(count, window)[item]
        self.start = np.flatnonzero(left >= need)
        self.item, self.left, self.need = item[self.start], left[self.start], need[self.start]
        self.shortest = int(self.need.min()) if len(self.need) else 0
        self.longest = int(self.left.max()) if len(self.left) else 0

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the items' vocabulary; 0 for all others."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the words that follow, by prefix doubling up to `depth` words."""
    rank, done = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while done < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-done] = rank[done:] + 1 if done < len(rank) else 0
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(len(rank), np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank, done = new, done * 2
        if rank.max() == len(rank) - 1 or done >= len(rank):
            break
    return order


def _bound(words: np.ndarray, order: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int, word: np.ndarray) -> np.ndarray:
    """First place in [lo, hi) of the sorted suffixes whose word at `depth` is not below `word`."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) >> 1
        below = words[order[np.minimum(mid, len(order) - 1)] + depth] < word
        lo = np.where(open_ & below, mid + 1, lo)
        hi = np.where(open_ & ~below, mid, hi)
    return lo


def search(tests: TestSuffixes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array of `words`, and for each test suffix its range there: all places that hold its window."""
    order = suffix_array(words, tests.longest)
    padded = np.concatenate([words, np.zeros(tests.longest + 1, words.dtype)])
    lo, hi = np.zeros(len(tests.start), np.int64), np.full(len(tests.start), len(order))
    active, depth = np.arange(len(lo)), 0
    while len(active := active[tests.need[active] > depth]):
        word = tests.words[tests.start[active] + depth]
        lo[active] = _bound(padded, order, lo[active], hi[active], depth, word)
        hi[active] = _bound(padded, order, lo[active], hi[active], depth, word + 1)
        active, depth = active[lo[active] < hi[active]], depth + 1
    return order, lo, hi


def _match_lengths(tests: TestSuffixes, words: np.ndarray, suffix: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How many words each test suffix shares with the text at a place that holds its window."""
    length, grow = tests.need[suffix].copy(), np.arange(len(suffix))
    words = np.append(words, 0)
    while len(grow := grow[tests.left[suffix[grow]] > length[grow]]):
        n = length[grow]
        grow = grow[words[place[grow] + n] == tests.words[tests.start[suffix[grow]] + n]]
        length[grow] += 1
    return length


def _spread(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each range's number and places, one after another."""
    size = hi - lo
    which = np.repeat(np.arange(len(lo)), size)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + lo[which]


def _passages(tests: TestSuffixes, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple]]:
    """Word counts, and for each text with a window: its hit words, items and longest match."""
    words = find_words(texts)
    count = words.counts()
    if not len(tests.start) or not len(words.hashes):
        return count, {}
    # Words outside the items' vocabulary, and ends of texts, cut the text into runs.  A suffix
    # can only hold a window when its run is long enough, so all shorter runs leave the array.
    doc = words.owners()
    line = np.zeros(len(doc) + len(count) + 1, np.int64)
    line[1 + np.arange(len(doc)) + doc] = tests.ranks(words.hashes)
    cuts = np.flatnonzero(line == 0)
    size = np.diff(cuts) - 1
    keep = size >= tests.shortest
    if not keep.any():
        return count, {}
    _, places = _spread(cuts[:-1][keep] + 1, cuts[:-1][keep] + size[keep] + 2)  # each run and the cut after it
    order, lo, hi = search(tests, line[places])
    hit = np.flatnonzero(lo < hi)
    if not len(hit):
        return count, {}
    text_of = np.zeros(len(line), np.int64)
    text_of[1 + np.arange(len(doc)) + doc] = doc
    # Hit words: each different window marks its locations once.
    ranges = np.unique(np.stack([lo[hit], hi[hit], tests.need[hit]]), axis=1)
    which, at = _spread(ranges[0], ranges[1])
    begin, need = places[order[at]], ranges[2][which]
    level = np.zeros(len(line) + 1, np.int64)
    np.add.at(level, begin, 1)
    np.add.at(level, begin + need, -1)
    covered = np.cumsum(level) > 0
    edges = np.diff(np.concatenate([[False], covered]).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    which, at = _spread(lo[hit], hi[hit])
    suffix, where = hit[which], places[order[at]]
    pairs = np.unique(text_of[where] * len(tests.ids) + tests.item[suffix])
    length = _match_lengths(tests, line[places], suffix, order[at])
    rank = np.lexsort((tests.item[suffix], where, -length, text_of[where]))
    _, top = np.unique(text_of[where][rank], return_index=True)
    out: dict[int, tuple] = {}
    first = words.first[:-1] + np.arange(len(count)) + 1  # place of each text's first word in `line`
    for k in top:
        i = rank[k]
        d = text_of[where[i]]
        out[int(d)] = ([], [], (int(where[i] - first[d]), int(length[i]), tests.ids[tests.item[suffix[i]]]))
    for a, b in zip(starts, ends):
        d = int(text_of[a])
        out[d][0].append((int(a - first[d]), int(b - first[d])))
    for p in pairs:
        out[int(p // len(tests.ids))][1].append(tests.ids[p % len(tests.ids)])
    return count, out


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _search_udf(tests: Broadcast, window: int) -> Callable:
    """Column function of (text, what earlier blocks found) for one block of test items."""

    def look(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        suffixes = TestSuffixes(*tests.value, window)
        for batch, earlier in texts:
            rows = []
            known = earlier.to_pylist() if earlier.null_count < len(earlier) else None
            for piece in pieces(batch):
                count, hits = _passages(suffixes, piece)
                for d, n in enumerate(count.tolist()):
                    spans, ids, longest = hits.get(d, ([], [], None))
                    if known and (old := known[len(rows)]):
                        spans = _merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                        ids = list({*ids, *old["items"]})
                        was = old["longest"] and (old["longest"]["start"], old["longest"]["words"], old["longest"]["item"])
                        longest = min((x for x in (longest, was) if x), key=lambda x: (-x[1], x[0], x[2]), default=None)
                    rows.append((n, [{"start": a, "end": b} for a, b in spans], sorted(set(ids)), longest and dict(zip(("start", "words", "item"), longest))))
            yield pa.array([dict(zip(("n_words", "spans", "items", "longest"), r)) for r in rows], _ARROW)

    return F.arrow_udf(look, FOUND).asNondeterministic()  # so that filters on its result don't run it again


def find_test_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, found: str = "found", block_bytes: int = 32 << 20) -> DataFrame:
    """`docs` with a struct column `found`: where test items stand verbatim in each text.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A
    window is `window` words in a row of an item, or all words of a shorter item.
    `spans` are the word ranges that windows cover, `items` the ids of the items that
    have an occurring window, `longest` the longest match (first place, then first item,
    on ties).  Null and empty texts have no words and no matches; items without an id or
    without words match nothing.  An existing column named `found` is replaced.

    The items are broadcast in blocks of about `block_bytes`.  When there are several,
    each gets its own pass over `docs`, which is written to the checkpoint folder in between.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna().distinct()
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, ceil(total / block_bytes))
    out = docs.drop(found)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        tests = spark.sparkContext.broadcast((part["id"].to_pylist(), part["text"].cast(pa.large_string()).combine_chunks()))
        earlier = F.col(found) if block else F.lit(None).cast(FOUND)
        out = out.withColumn(found, _search_udf(tests, window)(F.col(text), earlier))
        if block < blocks - 1:
            path = f"{checkpoint_dir(spark)}/passages-{uuid.uuid4().hex[:12]}"
            out.write.parquet(path)
            out = spark.read.schema(out.schema).parquet(path)
    return out


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """`docs` without the documents that hold a window of a test item; options as in `find_test_passages`."""
    found = "found" + "_" * sum(c.startswith("found") for c in docs.columns)
    return find_test_passages(docs, items, found=found, **options).where(F.size(f"{found}.items") == 0).drop(found)
