"""Token counts of texts by look-up of their pre-tokens' lengths.

Two tiers on the map side: a broadcast table with the lengths of the strings in the
tokenizer's own vocabulary (its frequent strings), then a cache in each worker that
encodes what the table misses.  Pre-tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How a byte-level tokenizer splits a text; encoding never crosses these borders.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Lengths that a worker remembers before it starts afresh.
CACHE_SIZE = 400_000


class Lengths(dict):
    """Token counts of pre-tokens; unknown ones are encoded and remembered."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) < 64:
            self[piece] = n
        return n

    def trim(self) -> None:
        if len(self) > len(self.frequent) + CACHE_SIZE:
            self.clear()
            self.update(self.frequent)


@lru_cache(2)
def _tokenizer(spec: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """`docs` with a column of the number of tokens that a byte-level BPE tokenizer gives each text.

    Counts equal the tokenizers library's with add_special_tokens=False and without
    truncation or padding; special tokens written in a text count as one.  Null and
    empty texts have 0.  An existing column of that name is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    tokenizer = _tokenizer(spec)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if special:
        marks = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
    whole = regex.compile(SPLIT)
    known = [t for t in tokenizer.decode_batch([[i] for i in tokenizer.get_vocab(with_added_tokens=False).values()]) if "�" not in t and whole.fullmatch(t)]
    frequent = dict(zip(known, (len(e.ids) for e in tokenizer.encode_batch(known, add_special_tokens=False))))
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent))  # as large as the vocabulary

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec, frequent = shared.value
        split, cut = regex.compile(SPLIT), regex.compile(marks) if special else None
        lengths = Lengths(_tokenizer(spec), frequent)
        for batch in texts:
            out = []
            for value in batch:
                t, n = value.as_py() or "", 0
                if any(mark in t for mark in special):
                    parts = cut.split(t)
                    n = len(parts) - 1
                else:
                    parts = (t,)
                for part in parts:
                    n += sum(map(lengths.__getitem__, split.findall(part)))
                out.append(n)
                lengths.trim()
            yield pa.array(out, pa.int64())

    return docs.withColumn(tokens, F.arrow_udf(count, "long").asNondeterministic()(text))
