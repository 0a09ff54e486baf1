"""License detection with ordered signature rules, in Spark expressions only.

`license_rules.txt` holds the rules.  A text without any license word is passed over;
elsewhere a rule's regular expression runs only if its keyword occurs.  A detection
that lies inside one of the same or a better section is dropped, so "apache license"
gives way to "apache license version 2 0".
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Beginnings of words; every rule's keyword holds one of them.
LICENSE_WORDS = (
    "licen copyright rights permission restriction fee redistribution portions endorse advertising compliance misrepresented damages domain commons creativecommons "
    "cc gnu gpl lgpl agpl mpl epl eupl cddl bsd clause datenlizenz odbl wtfpl unlicense cecill mulan openrail zlib ncsa apache openssl python noncommercial sharealike noderiv proprietary "
    "written prohibited published distribution mozilla fuck"
).split()
#: How sure a detection of each section is.
WEIGHTS = (1.0, 0.9, 0.7, 0.4)


@lru_cache
def rules() -> list[tuple[int, str, str, str]]:
    """Section (0 is best), label, keyword and regular expression of each rule, in order."""
    out, section = [], -1
    for line in files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines():
        if line.startswith("["):
            section += 1
        elif line and not line.startswith("#"):
            out.append((section, *line.split(" | ", 2)))
    return out


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters, one space before, between and after."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, pattern: Column, more_words: Column | int = 0) -> Column:
    """Word ranges (start, end) where a pattern matches whole words; `more_words` are matched by its lookahead."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    found = F.regexp_extract_all(words, whole, F.lit(0))
    steps = F.arrays_zip(F.slice(F.split(words, whole, -1), F.lit(1), F.size(found)).alias("before"), found.alias("match"))
    begin = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("out"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + _spaces(x["before"])
        end = start + _spaces(x["match"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(start.alias("start"), (end + 1 + more_words).alias("end")))).alias("out"))

    return F.aggregate(steps, begin, step, lambda s: s["out"])


def phrase_places(words: Column, phrase: str) -> Column:
    """Word ranges where the phrase's words stand in a row, overlapping ones too."""
    first, _, rest = phrase.partition(" ")
    pattern = f"{first}(?= {rest} )" if rest else first
    return F.when(F.contains(words, F.lit(f" {phrase} ")), places(words, F.lit(pattern), phrase.count(" "))).otherwise(F.array())


def _detections(words: Column) -> Column:
    """Matches of all rules, each as (start, -end, section, label), sorted."""
    table = F.array(*(F.struct(F.lit(s).alias("section"), F.lit(label).alias("label"), F.lit(f" {k}").alias("keyword"), F.lit(p).alias("pattern")) for s, label, k, p in rules()))
    tried = F.filter(table, lambda r: F.contains(words, r["keyword"]))
    found = F.transform(tried, lambda r: F.transform(places(words, r["pattern"]), lambda m: F.struct(m["start"].alias("start"), (-m["end"]).alias("back"), r["section"].alias("section"), r["label"].alias("label"))))
    return F.array_sort(F.flatten(found))


def _outermost(found: Column) -> Column:
    """Detections that none of the same or a better section covers, in one sweep over the sorted list."""
    begin = F.struct(F.array_repeat(F.lit(-1), len(WEIGHTS)).alias("upto"), F.array().cast("array<struct<start: int, end: int, label: string, score: double>>").alias("out"))

    def step(state: Column, d: Column) -> Column:
        end = -d["back"]
        covered = F.array_max(F.slice(state["upto"], F.lit(1), d["section"] + 1)) >= end
        score = F.element_at(F.array(*map(F.lit, WEIGHTS)), d["section"] + 1)
        kept = F.struct(d["start"].alias("start"), end.alias("end"), d["label"].alias("label"), score.alias("score"))
        upto = F.transform(state["upto"], lambda e, k: F.when(k == d["section"], F.greatest(e, end)).otherwise(e))
        return F.when(covered, state).otherwise(F.struct(upto.alias("upto"), F.concat(state["out"], F.array(kept)).alias("out")))

    return F.aggregate(found, begin, step, lambda s: s["out"])


def _labelled(label: str) -> Callable[[Column], Column]:
    return lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(label).alias("label"))


def find_licenses(docs: DataFrame, phrases: dict[str, str], text: str = "text", found: str = "licenses") -> DataFrame:
    """`docs` with a struct column: n_words, places of each phrase, and the rules' detections.

    `phrases` maps phrases to labels; their `places` (start, end, label) are all reported.
    `detections` (start, end, label, score) have been through the containment rule.  Positions
    count words from 0, end exclusive.  Null and empty texts have no words.  An existing column
    named `found` is replaced.
    """
    words = "words" + "_" * sum(c.lower().startswith("words") for c in docs.columns)
    plain = docs.withColumn(words, plain_words(F.col(text)))
    w = F.col(words)
    named = [F.transform(phrase_places(w, phrase), _labelled(label)) for phrase, label in phrases.items()]
    detections = F.when(w.rlike(f" (?:{'|'.join(LICENSE_WORDS)})"), _outermost(_detections(w))).otherwise(F.array())
    n_words = F.when(w == "  ", 0).otherwise(_spaces(w) - 1)
    return plain.withColumn(found, F.struct(n_words.alias("n_words"), F.array_sort(F.concat(*named)).alias("places"), detections.alias("detections"))).drop(words)
