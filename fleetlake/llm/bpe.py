"""BPE encoding as a streaming transducer with bounded lookahead, and incremental decoding.

A token at the front of the buffer is final once the text behind it is longer than the
merge list's sufficient lookahead: no continuation can change it any more.  So an
endless word is encoded in constant memory.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from fleetlake.llm.words import pieces

#: A worker remembers the tokens of at most twice so many words, about 160 bytes each, and of no word of REMEMBERED letters or more.
CACHE_SIZE = 400_000
REMEMBERED = 64
#: Rows decoded at once; the tokens' text is several times as large as their ids.
ROWS = 256


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Letters behind a token that settle it, whatever follows them.

    Two continuations of a text give the same tokens up to a border that each merge rule
    can move left by its left part only, and only if its right part begins with what the
    rule before it moved over.  Rules act in the order of the list, so the longest such
    chain bounds the reach of any later text.
    """
    reach: dict[str, int] = {}  # longest chain of later rules whose right part begins with the key
    most = 0
    for left, right in reversed(merges):
        chained = len(left) + reach.get(left, 0)
        most = max(most, chained)
        for k in range(1, len(right) + 1):
            if reach.get(right[:k], 0) < chained:
                reach[right[:k]] = chained
    return most + max((len(a) + len(b) for a, b in merges), default=1)


@lru_cache(1)
def disputed_characters() -> frozenset[str]:
    """Characters that the tokenizers library and Python lower-case or class differently, as their Unicode versions differ."""
    given = [chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000]  # no letters or numbers are assigned beyond
    lowered = normalizers.Lowercase().normalize_str("\n".join(given)).split("\n")
    found = {c for c, low in zip((c for c in given if c != "\n"), filter(None, lowered)) if c.lower() != low}
    for kind in (r"\p{L}+", r"\p{N}+", r"\s+"):
        runs = pre_tokenizers.Split(Regex(kind), "removed", invert=True).pre_tokenize_str("".join(given))
        found |= set("".join(run for run, _ in runs)) ^ set("".join(regex.findall(kind, "".join(given))))
    return frozenset(found)


class Remembered(dict):
    """What `encode` gives for words, kept for those seen lately.

    When CACHE_SIZE words are held they become the older half, and the half before them is forgotten.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) < REMEMBERED:
            if len(self) >= CACHE_SIZE:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Transducer:
    """Encodes texts as the tokenizer file says; `disputed` characters are lower-cased and classed by the library."""

    def __init__(self, spec: str, disputed: frozenset[str]) -> None:
        parts = json.loads(spec)
        model = parts["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {m: k for k, m in enumerate(merges)}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.lookahead = sufficient_lookahead(merges)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        steps = [parts["normalizer"], *(parts["normalizer"] or {}).get("normalizers", ())]
        kinds = {s["type"] for s in steps if s}
        self.nfc, self.lower = "NFC" in kinds, "Lowercase" in kinds
        splits = [s["pattern"]["Regex"] for s in (parts["pre_tokenizer"] or {}).get("pretokenizers", ()) if s["type"] == "Split"]
        self.split = regex.compile(splits[0])
        self.library_split = pre_tokenizers.Split(Regex(splits[0]), "removed", invert=True)
        self.disputed = disputed
        self.letters = byte_letters()
        self.known = Remembered(self.word)

    def merged(self, symbols: list[str]) -> list[str]:
        """All merges of a run of symbols, lowest rank first; equal pairs are merged in one pass."""
        rank, far = self.ranks.get, len(self.ranks)
        while len(symbols) > 1:
            found = list(map(rank, zip(symbols, symbols[1:]), repeat(far)))
            best = min(found)
            if best == far:
                break
            k = found.index(best)
            left, right = symbols[k : k + 2]
            if found.count(best) == 1:
                symbols = [*symbols[:k], left + right, *symbols[k + 2 :]]
                continue
            out, last = symbols[:k], len(symbols) - 1
            while k <= last:
                if k < last and symbols[k] == left and symbols[k + 1] == right:
                    out.append(left + right)
                    k += 2
                else:
                    out.append(symbols[k])
                    k += 1
            symbols = out
        return symbols

    def merged_word(self, symbols: list[str]) -> list[str]:
        """The same for a few symbols, pair by pair from the left, which is faster there; `symbols` is changed."""
        rank, far, last = self.ranks.get, len(self.ranks), len(symbols) - 1
        found = list(map(rank, zip(symbols, symbols[1:]), repeat(far)))  # the rank of each symbol with the next
        while last and (best := min(found)) != far:
            k = found.index(best)
            symbols[k] += symbols.pop(k + 1)
            del found[k]
            last -= 1
            if k:
                found[k - 1] = rank((symbols[k - 1], symbols[k]), far)
            if k < last:
                found[k] = rank((symbols[k], symbols[k + 1]), far)
        return symbols

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word's symbols, each emitted once no later symbol can change it."""
        buffer: list[str] = []
        limit = 3 * self.lookahead
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) >= limit:
                at = 0
                for token in self.merged(buffer):
                    # A token is final if all of the lookahead stands behind it.
                    if at + len(token) > limit - self.lookahead:
                        break
                    yield token
                    at += len(token)
                buffer = buffer[at:]
        yield from self.merged(buffer)

    def word(self, word: str) -> bytes:
        """The ids of a word's tokens, as 32-bit numbers."""
        letters = self.letters
        data = word.encode("utf-8")
        if len(data) < 64:  # far less than the stream buffers
            tokens = self.merged_word([*map(letters.__getitem__, data[:-1]), letters[data[-1]] + self.suffix])
        else:
            tokens = self.stream(chain((letters[b] for b in data[:-1]), (letters[data[-1]] + self.suffix,)))
        return array("i", [self.vocabulary[t] for t in tokens if t in self.vocabulary]).tobytes()

    def words(self, text: str) -> list[str]:
        """The normalised words of a text without special tokens."""
        if self.nfc and not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        if not text.isascii() and not self.disputed.isdisjoint(text):
            text = normalizers.Lowercase().normalize_str(text) if self.lower else text
            return [word for word, _ in self.library_split.pre_tokenize_str(text)]
        if self.lower:
            text = text.replace("Σ", "σ").lower()  # no final sigma: each letter is lowered alone
        return self.split.findall(text)

    def encode(self, text: str) -> np.ndarray:
        out = []
        for part in self.marks.split(text) if any(mark in text for mark in self.special) else (text,):
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
            else:
                out.append(b"".join(map(self.known.__getitem__, self.words(part))))
        return np.frombuffer(b"".join(out), np.int32)


@lru_cache(2)
def _transducer(spec: str, disputed: frozenset[str]) -> Transducer:
    return Transducer(spec, disputed)


def text_of_bytes(pieces: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of byte strings; a character may be spread over several, invalid bytes become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for piece in pieces:
        if out := state.decode(piece):
            yield out
    if out := state.decode(b"", True):
        yield out


def _shared_spec(docs: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` with a column of token ids, as the tokenizers library gives them without added special tokens.

    For BPE tokenizer files that split words by a pattern.  Special tokens written in a text
    get their own ids.  Null and empty texts have no tokens.  An existing column of that name is replaced.
    """
    spec, disputed = _shared_spec(docs, tokenizer_file), disputed_characters()

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(spec.value, disputed)
        for part in chain.from_iterable(map(pieces, texts)):  # small results, so that little waits on either side
            found = [transducer.encode(t.as_py() or "") for t in part]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int32)
            yield pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *found]))

    return docs.withColumn(ids, F.arrow_udf(encode, "array<int>").asNondeterministic()(text))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """`docs` with a column of the text that the ids stand for, special tokens included.

    A byte-level decoder joins the tokens' bytes and reads them as UTF-8; a tokenizer
    file without a decoder writes its tokens with spaces between.  Unknown ids are
    skipped; null and empty arrays give an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        parts = json.load(f)
    special = {t["id"]: t["content"] for t in parts["added_tokens"]}
    names = {i: t for t, i in parts["model"]["vocab"].items()} | special
    if (parts["decoder"] or {}).get("type") != "ByteLevel":
        # One constant array of all tokens; no text of a token holds a zero byte, and none is empty.
        tokens = F.split(F.lit("\0".join(names.get(i, "") for i in range(max(names) + 1))), "\\x00")
        known = F.filter(F.transform(ids, lambda i: F.get(tokens, i)), lambda t: t != "")
        return docs.withColumn(decoded, F.coalesce(F.array_join(known, " "), F.lit("")))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        value = {letter: b for b, letter in enumerate(byte_letters())}
        data = {i: t.encode() if i in special else bytes(value[c] for c in t) for i, t in names.items()}
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                yield pa.array(["".join(text_of_bytes(data.get(i, b"") for i in x.as_py() or ())) for x in batch.slice(k, ROWS)], pa.string())

    return docs.withColumn(decoded, F.arrow_udf(decode, "string").asNondeterministic()(ids))
