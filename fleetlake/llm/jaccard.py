"""Exact Jaccard join of texts by their word n-grams, as groups of linked documents.

Texts with equal sets are one node.  Nodes that could be linked are dealt to the same
task by keys of their sorted sets, and joined there with inverted index lists:

- a list is ordered by what remains of a set behind the n-gram's position, so a block of
  sets that are too short from there on is skipped at once;
- once a set's overlaps are known, those of the sets most like it follow within bounds, and
  a set that can have no further answer is never looked up.

Keys: two neighbouring n-grams in an order of hashes, frequent n-grams last.  Of the first
elements of two sets at 0.75 similarity, no two neighbours are equal with a chance below
1e-8; sets of up to 2 * FIRST n-grams use all neighbours, which cannot miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.graphs import components, local_roots, written
from fleetlake.llm.words import SPACED, find_words, mix, pieces, shingles

FIRST = 48
#: n-grams of this many documents or more go last in the order; MOST_COMMON of them at most.
COMMON, MOST_COMMON = 100, 500_000
FILTER_BITS = 1 << 26
#: n-grams joined at once, about 100 bytes of memory each; larger groups are split into parts that meet in pairs.
TASK_SHINGLES = 2_000_000
#: Similar sets differ in size by a factor of 4/3 at most, so they are in the same or in neighbouring bands of this width.
BAND = 0.2877


def text_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text one after another, their bounds, and a 64-bit id of each set."""
    sets, size = [np.zeros(0, np.uint64)], [0]
    for piece in pieces(texts):
        grams, first = shingles(find_words(piece, SPACED), n)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            s = np.sort(grams[a:b])
            if len(s) > 1:
                s = s[np.concatenate([[True], s[1:] != s[:-1]])]
            sets.append(s)
            size.append(len(s))
    flat, bounds = np.concatenate(sets), np.cumsum(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat + np.uint64(1)), dtype=np.uint64)])
    return flat, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _slices(flat: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets of some rows one after another, and their sizes."""
    size = np.diff(bounds)[rows]
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(bounds[rows], size)
    return flat[at], size


def _sizes(n: int):
    """Size and id of each text's set; the first row of a batch also has the batch's common n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, bounds, node = text_sets(batch["text"], n)
            size = np.diff(bounds)
            _, rows = np.unique(node, return_index=True)
            grams, count = np.unique(_slices(flat, bounds, rows)[0], return_counts=True)
            often = count >= 3
            listed = pa.StructArray.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(count[often].astype(np.int64))], ["gram", "n"])
            ends = np.full(len(batch) + 1, len(listed), np.int32)
            ends[0] = 0
            common = pa.ListArray.from_arrays(ends, listed)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(size), pa.array(node, mask=size == 0), common], ["key", "size", "node", "common"])

    return run


def _keys(n: int, common, buckets: int):
    """Packed (key, node) pairs of each bucket; of nodes with a key in common within a batch, one stands for all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = common.value
        maybe = np.zeros(1 << 20, bool)
        maybe[(often & np.uint64(len(maybe) - 1)).astype(np.int64)] = True
        for batch in batches:
            flat, bounds, node = text_sets(batch["text"], n)
            late = maybe[(flat & np.uint64(len(maybe) - 1)).astype(np.int64)]
            late[late] = np.isin(flat[late], often)
            _, rows = np.unique(node, return_index=True)
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for r in rows.tolist():
                s, f = flat[bounds[r] : bounds[r + 1]], late[bounds[r] : bounds[r + 1]]
                if f.any():
                    rare, frequent = s[~f], s[f]
                    if len(s) > 2 * FIRST:
                        rare, frequent = rare[:FIRST], frequent[: FIRST if 5 * len(frequent) >= len(s) else 0]
                    s = np.concatenate([rare, frequent])
                elif len(s) > 2 * FIRST:
                    s = s[:FIRST]
                if len(s) > 1:
                    keys.append(s[:-1] * np.uint64(0x9FB21C651E98DF25) + s[1:])
                    nodes.append(np.full(len(s) - 1, node[r]))
            key, owner = mix(np.concatenate(keys)), np.concatenate(nodes)
            order = np.argsort(key, kind="stable")
            key, owner = key[order], owner[order]
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            same = np.flatnonzero(~new)
            a, b = local_roots(owner[same], owner[same - 1])
            joint = mix(a.view(np.uint64) ^ mix(b.view(np.uint64)))  # a key of the two alone carries the link on
            key, owner = np.concatenate([key[new], joint, joint]), np.concatenate([owner[new], a, b])
            bucket = (key >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            key, owner = key[order], owner[order]
            cut = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cut))
            packed = [np.stack([key[cut[k] : cut[k + 1]].view(np.int64), owner[cut[k] : cut[k + 1]]]).tobytes() for k in full]
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(packed, pa.binary())], ["bucket", "pairs"])

    return run


def _meet(rows: pa.Table) -> pa.Table:
    """Links between nodes with equal keys, as one star for each group of them."""
    pairs = np.concatenate([np.frombuffer(x.as_py(), np.int64).reshape(2, -1) for x in rows["pairs"]], axis=1)
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    same = np.flatnonzero(pairs[0, 1:] == pairs[0, :-1])
    node, root = local_roots(pairs[1, same], pairs[1, same + 1])
    away = node != root
    return pa.table({"a": node[away], "b": root[away]})


def linked_sets(flat: np.ndarray, size: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect (100 * intersection >= percent * union)."""
    g, whole = len(size), 100 + percent
    owner = np.repeat(np.arange(g), size)
    _, word, count = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    count = np.sort(count, kind="stable")
    first = np.concatenate([[0], np.cumsum(size)])
    word = rank[word]
    word = word[np.lexsort((word, owner))]  # each set from rare to frequent
    remains = np.repeat(first[1:], size) - np.arange(len(word))
    order = np.lexsort((-remains, word))  # index lists, longest remainder first
    holder, remainder = owner[order], remains[order]
    begin = np.concatenate([[0], np.cumsum(count)])
    root, settled, out = np.arange(g), np.zeros(g, bool), []

    def entries(words: np.ndarray) -> np.ndarray:
        n = count[words]
        return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[words], n)

    for p in range(g):
        if settled[p]:
            continue
        own = word[first[p] : first[p + 1]]
        own = own[count[own] > 1]
        least = -(-size[p] * percent // 100)  # any answer shares this many
        prefix = word[first[p] : first[p] + size[p] - least + 1]
        prefix = prefix[count[prefix] > 1]
        if not len(prefix):
            continue
        found = []
        for w in prefix[count[prefix] > 64]:  # long lists: skip the block that remains too short
            upto = np.searchsorted(-remainder[begin[w] : begin[w + 1]], -least, side="right")
            found.append(holder[begin[w] : begin[w] + upto])
        at = entries(prefix[count[prefix] <= 64])
        found.append(holder[at[remainder[at] >= least]])
        near = np.concatenate(found)
        if not (root[near] != root[p]).any():
            continue
        shared = np.bincount(holder[entries(own)], minlength=g)
        shared[p] = size[p]
        alike = np.flatnonzero(shared * whole >= percent * (size[p] + size))
        joined = np.unique(root[alike], return_index=True)
        out += [(p, int(alike[k])) for r, k in zip(*joined) if r != root[p]]
        root[np.isin(root, joined[0])] = root[p]
        # For a set y like p and any z: |y & z| <= |p & z| + |y - p|.  If that is too few for
        # every z outside the group, y has no answer left to add.
        outside = root != root[p]
        most = (whole * shared - percent * size)[outside].max() if outside.any() else None
        settled[alike] |= most is None or most + whole * (size - shared)[alike] < percent * size[alike]
    return out


def _join_groups(percent: int):
    """Joins each run of rows of the same group; rows arrive sorted by group and node, and copies of a set are passed over."""

    def links(node: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = np.array(linked_sets(np.concatenate(sets), np.array([len(s) for s in sets]), percent), np.int64).reshape(-1, 2)
        return node[found[:, 0]], node[found[:, 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, sets = None, [], []
        for batch in batches:
            found = []
            for r, part, node, grams in zip(batch["root"].to_pylist(), batch["part"].to_pylist(), batch["node"].to_pylist(), batch["grams"]):
                if (r, part) != group:
                    if len(nodes) > 1:
                        found.append(links(np.array(nodes), sets))
                    group, nodes, sets = (r, part), [], []
                if nodes and nodes[-1] == node:
                    continue
                nodes.append(node)
                sets.append(np.frombuffer(grams.as_buffer(), np.uint64).copy())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])
        if len(nodes) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links(np.array(nodes), sets)], ["a", "b"])

    return run


def _sets_of(n: int, wanted):
    """(node, n-grams) of the nodes that the filter holds, each once a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, bounds, node = text_sets(batch["text"], n)
            _, rows = np.unique(node, return_index=True)
            slot = node[rows] & (FILTER_BITS - 1)
            rows = rows[(wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)]
            for k in range(0, len(rows), 1000):
                part = rows[k : k + 1000]
                yield pa.RecordBatch.from_arrays([pa.array(node[part]), pa.array([flat[bounds[r] : bounds[r + 1]].tobytes() for r in part], pa.binary())], ["node", "grams"])

    return run


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A bit for each node's low bits: FILTER_BITS / 8 bytes, however many nodes there are."""
    slot = F.col("node").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    bits = nodes.select(F.bitmap_bucket_number(slot).alias("k"), F.bitmap_bit_position(slot).alias("bit")).groupBy("k").agg(F.bitmap_construct_agg("bit").alias("bits"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for k, block in zip(*(c.to_pylist() for c in bits.toArrow().columns)):
        table[(k - 1) * 4096 :][: len(block)] = np.frombuffer(block, np.uint8)
    return table


def parts_that_meet(near: DataFrame, most: int) -> DataFrame:
    """(root, node, tasks) for the sets (root, node, size) of each group: numbers of the tasks that join a set with others.

    A group of up to `most` n-grams is one task.  A larger one is cut into parts of half as many, by size and then
    by chance, and a task joins two parts; parts whose sets differ too much in size to be similar don't meet.
    """
    band = F.floor(F.log("size") / BAND)
    banded = near.withColumn("band", band)
    group, order = Window.partitionBy("root"), Window.partitionBy("root").orderBy("band")
    weight = banded.groupBy("root", "band").agg(F.sum("size").alias("n")).withColumn("whole", F.sum("n").over(group) <= most)
    weight = weight.withColumn("parts", F.ceil(F.col("n") * 2 / most)).withColumn("first", F.sum("parts").over(order) - F.col("parts"))
    beside = order.rangeBetween(-1, 1)
    weight = weight.withColumn("low", F.min("first").over(beside)).withColumn("high", F.max(F.col("first") + F.col("parts")).over(beside) - 1)
    mine = F.col("first") + F.pmod(F.xxhash64("node"), "parts")
    pair = lambda k: F.least(k, mine) * (1 << 31) + F.greatest(k, mine)
    tasks = F.when(F.col("whole"), F.array(F.lit(0).cast("long"))).otherwise(F.transform(F.sequence("low", "high"), pair))
    return banded.join(weight, ["root", "band"]).select("root", "node", tasks.alias("tasks"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """(key, n_shingles, group) for every row of `docs`; `group` is the smallest key reachable over links.

    A text's set holds its distinct runs of `n` words (a shorter text: the whole), words being
    anything between white space, A-Z lower-cased.  Two texts are linked when 100 *
    intersection >= `percent` * union; `percent` is 75 or more.  Null texts and texts without words have an empty set
    and stand alone.  Rows with a null key take part; a group of only such rows has a null `group`.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["key"]]).add("size", T.LongType()).add("node", T.LongType())
    measured = T.StructType(list(schema)).add("common", T.ArrayType(T.StructType().add("gram", T.LongType()).add("n", T.LongType())))
    sized = written(rows.mapInArrow(_sizes(n), measured), "sets")
    common = sized.where("common is not null").select(F.explode("common").alias("c")).groupBy("c.gram").agg(F.sum("c.n").alias("n")).where(F.col("n") >= COMMON)
    common = common.orderBy(F.desc("n"), "gram").limit(MOST_COMMON).select("gram").toArrow()["gram"].to_numpy()  # 4 MB at most
    count = sized.count()
    buckets = ceil(count * FIRST * 16 / (4 << 20)) or 1
    keys = rows.select("text").mapInArrow(_keys(n, spark.sparkContext.broadcast(np.sort(common.view(np.uint64))), buckets), "bucket int, pairs binary")
    near = written(components(keys.groupBy("bucket").applyInArrow(_meet, "a long, b long"), count), "near", count)

    met = parts_that_meet(near.join(sized.where("size > 0").select("node", "size").distinct(), "node"), TASK_SHINGLES)
    sets = rows.select("text").mapInArrow(_sets_of(n, spark.sparkContext.broadcast(_node_filter(near))), "node long, grams binary")
    dealt = sets.join(met, "node").select("root", "node", "grams", F.explode("tasks").alias("part"))
    links = dealt.repartition("root", "part").sortWithinPartitions("root", "part", "node").mapInArrow(_join_groups(percent), "a long, b long")

    grouped = sized.drop("common").join(components(links, count), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("key").alias("group"))
    out = grouped.join(lowest, "root", "left")
    return out.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("group")).alias("group"))
