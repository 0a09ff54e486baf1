"""Secret scanning: known credential shapes, and literals assigned to sensitive names.

Source and configuration syntax is lexed into (name, literal) pairs.  Names that
stand for constants are replaced by what was assigned to them, and each literal is
scored by the sensitive names it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_CHARS, ACCESS_CHARS = 6, 20

#: How telling words in a name are.
SENSITIVE = {
    "password": 1.0, "passwords": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "secrets": 1.0, "token": 0.9, "credential": 0.9, "credentials": 0.9, "auth": 0.7,
    "apikey": 1.0, "api_key": 1.0, "privatekey": 1.0, "private_key": 1.0, "accesskey": 0.9, "access_key": 0.9,
}
#: Whether a text can hold any of them.
_HINT = re.compile(r"pass(?:word|wd|phrase)|pwd|secret|token|credential|auth|(?:api|private|access)[_.-]?key")
#: The words of a name: apiKey, api_key, API-KEY and api.key have the same two.
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_WHOLE = re.compile(r"(?<![a-z])(?:" + "|".join(sorted(SENSITIVE, key=len, reverse=True)) + r")(?![a-z])")

#: A name and an assignment sign.
_TARGET = re.compile(r"""(?<![\w$.-])["']?([A-Za-z_$][\w$.-]*+)["']?[ \t]*+(?:=>|:=|=(?!=)|:(?![:/]))[ \t]*+""", re.ASCII)
#: A quoted literal, three quotes first; a backslash takes the next character along.
_QUOTED = re.compile(r'''(?:[rbuf]{1,2}(?=["']))?(?:"""((?:[^"\\]|\\.|"(?!""))*+)"""|\'{3}((?:[^'\\]|\\.|'(?!''))*+)\'{3}|"((?:[^"\\\n]|\\[^\n])*+)"|'((?:[^'\\\n]|\\[^\n])*+)'|`([^`\n]*+)`)''', re.DOTALL | re.IGNORECASE)
_BARE = re.compile(r"""[^\s"'`;,(){}\[\]<>]++""")
#: What may stand between the parts of one literal: white space or a plus sign; line ends only after a sign, a backslash or an open bracket.
_JOINT = re.compile(r"[ \t]*+(?:\+\s*+|\\\n[ \t]*+)?")
_JOINT_IN_BRACKETS = re.compile(r"\s*+(?:\+\s*+)?")
_BRACKET = re.compile(r"""\(\s*+(?=[rbufRBUF]{0,2}["'])""")
#: Words that stand for a missing value, and whole variables: $NAME, ${...}, $(...), %NAME%, %(name)s, {name}, {{...}}, {%...%}.
_PLACEHOLDER = re.compile(r"(?i)(?:none|null|true|false|change_?me|example|placeholder|your[_-]?\w*|x{3,}|\*+|\$[a-z_]\w*|\$\{[^{}]*\}|\$\([^()]*\)|%\w+%?|%\(\w+\)s|\{[\w.]*\}|\{\{[^{}]*\}\}|\{%[^{}]*%\})\Z")
LEAST_SCORE = 0.5


def strength(literal: str) -> float:
    """How much a literal looks like a secret, 0 to 1: its entropy in bits against that of 16 mixed characters."""
    if len(literal) < ASSIGN_CHARS or _PLACEHOLDER.match(literal):
        return 0.0
    n = len(literal)
    bits = -sum(c * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, bits / 40)


@lru_cache(10_000)
def sensitivity(name: str) -> float:
    """How telling a name is, by its whole words: `auth_token` is, `author` and `tokenizer` are not."""
    if not _HINT.search(name.lower()):
        return 0.0
    return max((SENSITIVE[w] for w in _WHOLE.findall("_".join(_PART.findall(name)).lower())), default=0.0)


def literal_at(text: str, at: int) -> tuple[int, int, str, bool] | None:
    """The literal that begins at a place: its span without the outer quotes, its value, and whether it is a bare word.

    Parts that the source joins, side by side or by a plus sign, are one literal.
    """
    bracket = _BRACKET.match(text, at)
    part = _QUOTED.match(text, bracket.end() if bracket else at)
    if not part:
        bare = _BARE.match(text, at)
        return bare and (*bare.span(), bare[0], True)
    start, values = part.start(part.lastindex), []
    while part:
        end = part.end(part.lastindex)
        values.append(part[part.lastindex])
        part = _QUOTED.match(text, (_JOINT_IN_BRACKETS if bracket else _JOINT).match(text, part.end()).end())
    return start, end, "".join(values), False


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """Spans and scores of literals that reach a sensitive name, directly or through constants."""
    constants: dict[str, tuple[int, int, str]] = {}
    best: dict[tuple[int, int], float] = {}
    at = 0
    while target := _TARGET.search(text, at):
        at = target.end()
        if not (found := literal_at(text, at)):
            continue
        *literal, bare = found
        at = max(at, literal[1])
        start, end, value = constants[target[1]] = constants.get(literal[2], literal) if bare else literal  # a bare word may name a constant
        weight = sensitivity(target[1])
        if weight and (score := weight * strength(value)) >= LEAST_SCORE:
            best[start, end] = max(score, best.get((start, end), 0.0))
    return [(a, b, s) for (a, b), s in best.items()]


def scan(text: str | None) -> list[tuple[int, int, int, float]]:
    """All spans of a text as (start, index of the kind, end, score), sorted; none for null."""
    if not text:
        return []
    found = [(*m.span(), 2, 1.0) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), 1, 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_CHARS]
    if ":" in text or "=" in text:
        low = text.lower()
        if _HINT.search(low):
            found += [(*m.span(), 0, 1.0) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_CHARS]
            found += [(a, b, 3, s) for a, b, s in assigned_literals(text)]
    return sorted((a, k, b, s) for a, b, k, s in found)


def _scan_all(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, k, b, s in scan(t.as_py())] for t in batch], _ARROW)


def _mask_all(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([masked(t.as_py()) for t in batch], pa.string())


def masked(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each span, overlapping ones joined, replaced by `mark`; null if it has none."""
    out, at, upto = [], 0, -1
    for a, _, b, _ in scan(text):
        if a >= upto:
            out += [text[at:a], mark]
        at = upto = max(upto, b)
    return "".join(out) + text[at:] if out else None


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """`docs` with a column `spans` of (kind, start, end, score), in code points, end exclusive.

    Kinds: `assign`, `access` and `hex` for known shapes, `literal` for values that reach a
    sensitive name.  Sorted by start, then kind in that order.  Null and empty texts have
    none.  An existing column named `spans` is replaced.
    """
    return docs.withColumn(spans, F.arrow_udf(_scan_all, SPANS).asNondeterministic()(text))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every secret in `text` replaced by `[secret]`; all other text and all rows stay."""
    return docs.withColumn(text, F.coalesce(F.arrow_udf(_mask_all, "string").asNondeterministic()(text), text))
