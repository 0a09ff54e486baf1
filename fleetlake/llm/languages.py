"""Language identification with bit-sliced Bloom filters over n-grams.

Tables of bit masks hold a Bloom filter for each language, one bit each, 64 languages to a
table: a look-up returns all languages that contain an n-gram.  A text's hits are counted per language,
corrected for the filter's false positives, and the language with most hits wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import ALNUM, LOWER, mix, pieces, text_bytes

#: n-grams are of letters and single spaces, in UTF-8 bytes.
GRAM = 5
HASHES = 3
#: Languages to a mask.
BITS = 64
#: Bytes of text handled at once, each of which takes some 60 bytes of memory, and n-grams passed on at once.
AT_ONCE, ROWS = 1 << 20, 100_000
_DIGITS = np.zeros(256, bool)
_DIGITS[0x30:0x3A] = True
_LETTER = np.where(ALNUM & ~_DIGITS, LOWER, 0x20).astype(np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """n-grams of all texts as integers, and bounds per text.  Each text is led and followed by a space."""
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    line = np.full(len(data) + 2 * n, 0x20, np.uint8)
    line[np.arange(len(data)) + np.repeat(2 * np.arange(n) + 1, np.diff(bounds))] = _LETTER[data]
    begins = bounds[:-1] + 2 * np.arange(n)
    keep = np.ones(len(line), bool)
    keep[1:] = (line[1:] != 0x20) | (line[:-1] != 0x20)  # runs of spaces count as one
    keep[begins] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    line, ends = line[keep], place[np.append(begins, len(keep))]
    code = np.zeros(max(0, len(line) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        code = code << np.uint64(8) | line[k : len(code) + k]
    whole = np.maximum(0, np.diff(ends) - GRAM + 1)
    first = np.concatenate([[0], np.cumsum(whole)])
    if first[-1] != len(code):  # leave out those that reach into the next text
        code = code[np.arange(first[-1]) + np.repeat(ends[:-1] - first[:-1], whole)]
    return code, first


def slots(code: np.ndarray, size: int) -> list[np.ndarray]:
    """The places of each n-gram in a filter of `size` (a power of two) entries."""
    h, bits = mix(code), np.uint64(size.bit_length() - 1)
    return [(h >> (bits * np.uint64(k)) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]


@dataclass
class LanguageModel:
    languages: list[str]
    filter: np.ndarray  # for each BITS languages, a bit mask of them for each slot

    @cached_property
    def false_positives(self) -> np.ndarray:
        """Chance that each language's filter holds an n-gram it never got."""
        return np.array([float(np.mean(self.filter[k // BITS] >> np.array(k % BITS, self.filter.dtype) & 1)) ** HASHES for k in range(len(self.languages))])

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """n-grams of each text, and how many each language holds, less the expected false positives."""
        code, first = grams(texts)
        at = slots(code, self.filter.shape[1])
        n, wrong = np.diff(first), self.false_positives
        out = np.zeros((len(n), len(self.languages)))
        for k in range(len(self.languages)):
            if k % BITS == 0:
                table = self.filter[k // BITS]
                masks = table[at[0]]
                for more in at[1:]:
                    masks &= table[more]
            seen = np.concatenate([[0], np.cumsum(masks >> np.array(k % BITS, masks.dtype) & 1, dtype=np.int64)])
            out[:, k] = np.maximum(0, np.diff(seen[first]) - n * wrong[k]) / (1 - min(wrong[k], 0.999))
        return n, out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each language hold each n-gram, summed over a batch."""
    above = np.uint64(8 * GRAM)  # an n-gram leaves the upper bits free for the number of its text or language

    def distinct(values: np.ndarray) -> np.ndarray:
        """Where a run of equal numbers begins."""
        new = np.ones(len(values), bool)
        new[1:] = values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        language = np.asarray(batch["language"]).astype(np.uint64)
        held, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for piece in pieces(batch["text"], AT_ONCE):
            code, first = grams(piece)
            code |= np.repeat(np.arange(len(piece), dtype=np.uint64) << above, np.diff(first))
            code.sort()
            code = code[distinct(code)]
            code = language[(code >> above).astype(np.int64)] << above | code & np.uint64((1 << 8 * GRAM) - 1)
            language = language[len(piece) :]
            held, n = np.concatenate([held, code]), np.concatenate([n, np.ones(len(code), np.int64)])
            order = np.argsort(held, kind="stable")
            held, n = held[order], n[order]
            begin = distinct(held)
            held, n = held[begin], np.add.reduceat(n, begin) if len(begin) else n
        for k in range(0, len(held), ROWS):
            part = held[k : k + ROWS]
            yield pa.RecordBatch.from_arrays(
                [pa.array((part >> above).astype(np.int32)), pa.array((part & np.uint64((1 << 8 * GRAM) - 1)).view(np.int64)), pa.array(n[k : k + ROWS])], ["language", "gram", "n"])


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", sample: int = 3000, size: int = 1 << 21, share: float = 0.004) -> LanguageModel:
    """Fill the filters from labelled texts.

    At most about `sample` texts of each language are used, chosen by a hash of the text.
    An n-gram enters a language's filter when at least two of its texts and `share` of
    them hold it, which keeps out quotations.  Rows without text or language are ignored.
    The driver receives one number for each filled slot, `size` at most for each 64 languages.
    Without labelled texts the model knows no language.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().orderBy("language").collect()}
    names = list(counts)
    kind = next(t for t, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, BITS)) if len(names) <= bits or bits == BITS)
    table = np.zeros((-(-len(names) // BITS), size), kind)
    if not names:
        return LanguageModel(names, table)
    number = F.create_map(*(F.lit(x) for k, name in enumerate(names) for x in (name, k)))[F.col("language")]
    part = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, sample / n))))[F.col("language")]
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part * (1 << 20)).select("text", number.alias("language"))
    least = F.create_map(*(F.lit(x) for k, n in enumerate(counts.values()) for x in (k, max(2.0 if n > 20 else 1.0, share * min(n, sample)))))
    held = chosen.mapInArrow(_count_grams, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least[F.col("language")])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = np.concatenate(slots(np.asarray(b["gram"]).view(np.uint64), size))
            part, bit = np.divmod(np.asarray(b["language"]).astype(np.int64), BITS)
            mask = np.left_shift(np.int64(1), bit)
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(part, HASHES)), pa.array(at), pa.array(np.tile(mask, HASHES))], ["part", "slot", "mask"])

    filled = held.mapInArrow(places, "part long, slot long, mask long").groupBy("part", "slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    table[filled["part"].to_numpy(), filled["slot"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64).astype(kind)
    return LanguageModel(names, table)


def _predict_udf(docs: DataFrame, model: LanguageModel) -> Callable[..., Column]:
    shared = docs.sparkSession.sparkContext.broadcast(model)  # `size` masks, whatever the input
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for piece in pieces(batch, AT_ONCE):
                n, hits = shared.value.hits(piece)
                best = hits.argmax(axis=1)
                score = np.clip(hits[np.arange(len(n)), best] / np.maximum(n, 1), 0, 1)
                out += zip(np.array(shared.value.languages, object)[best], score)
            names, scores = zip(*out) if out else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    return F.arrow_udf(predict, "struct<language: string, score: double>").asNondeterministic()


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "language") -> DataFrame:
    """`docs` with a struct column (language, score).

    `score` is the share of the text's n-grams that the language explains, 0 to 1.  Null texts
    and texts without a letter are `und` with score 0, as is every text if the model knows no language.  An existing column named `language` is replaced.
    """
    none = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(language, none)
    spoken = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn(language, _predict_udf(docs, model)(text))
    return found.withColumn(language, F.when(spoken, F.col(language)).otherwise(none))


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.3) -> DataFrame:
    """`docs` whose text one language explains to at least `least`; texts in no known language go."""
    name = "language" + "_" * sum(c.lower().startswith("language") for c in docs.columns)
    return identify_languages(docs, model, text, name).where(F.col(f"{name}.score") >= least).drop(name)
