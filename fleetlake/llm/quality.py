"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule rejects documents whose signal is above a cutoff.  The cutoffs of all rules
rise and fall together, by levels of strictness that are set without the documents that
test them.  In each stratum the strictest level is taken for which an exact binomial test
on labelled good documents still shows that the rules together reject at most the allowed
share.  Stricter levels reject more, so the levels need no correction; the error level is
split among the strata (Bonferroni), so the limits hold for all at once.  Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
#: Signals as shares from 0 to 1; higher is worse.
SIGNALS = {
    "symbols": lambda: F.try_divide("n_symbols", "word_chars"),
    "repeated_lines": lambda: F.try_divide("n_dup_lines", "n_lines"),
    "repeated_words": lambda: F.try_divide("n_repeat_words", "n_words"),
    "short_words": lambda: F.try_divide("n_words", "word_chars"),
}
#: Signals are compared in steps of 1 / BINS, which bounds what calibration sorts.
BINS = 2000
#: Levels of strictness, loosest first: the share of all documents that each rule may reject.
LEVELS = [0.2 * 0.75**k for k in reversed(range(30))]


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` and what the signals need, for each document.

    Words are runs of anything but white space.  word_chars: characters in words; n_symbols:
    characters of `#*$%&|<>`; n_lines: lines with a word; n_dup_lines: those equal to an
    earlier one; n_repeat_words: words inside three-word runs that the text has twice or
    more.  All are 0 for null and empty texts.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text")).select(
        "kept",
        F.regexp_extract_all(t, F.lit(f"[^{SPACE}]+"), F.lit(0)).alias("words"),
        F.size(F.regexp_extract_all(t, F.lit("[#*$%&|<>]"), F.lit(0))).alias("n_symbols"),
        F.filter(F.split(t, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
    )
    runs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    found = found.select(
        "kept",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        runs.alias("runs"),
    )
    # Sorted with their places, equal runs stand side by side.  Texts without any skip this.
    ordered = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda r, i: F.struct(r.alias("run"), i.alias("at")))))
    found = found.withColumn("ordered", ordered)
    repeated = F.filter("ordered", lambda r, i: r["run"].eqNullSafe(F.get("ordered", i - 1)["run"]) | r["run"].eqNullSafe(F.get("ordered", i + 1)["run"]))
    begin = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(F.sort_array(F.transform(repeated, lambda r: r["at"])), begin, lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n")), lambda s: s["n"])
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    return found.select("kept.*", *(F.col(c).cast("long").alias(c) for c in counts), F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def most_rejected(n: Column, share: float, error: float) -> Column:
    """The largest k for which P(X <= k) <= error, X binomial of n trials with chance `share`; -1 if there is none."""
    begin = F.struct((n * F.log(F.lit(1 - share))).alias("log_p"), F.lit(0.0).alias("total"), F.lit(-1).cast("long").alias("k"))

    def step(s: Column, k: Column) -> Column:
        total = s["total"] + F.exp(s["log_p"])
        after = s["log_p"] + F.log(F.greatest(n - k, F.lit(1e-300)) / (k + 1) * (share / (1 - share)))
        return F.struct(after.alias("log_p"), total.alias("total"), F.when(total <= error, k).otherwise(s["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * share)), begin, step, lambda s: s["k"])


def _bin(signal: Column) -> Column:
    return F.least(F.ceil(F.coalesce(signal, F.lit(0.0)) * BINS), F.lit(BINS)).cast("int")


def _bins() -> Column:
    return F.struct(*(_bin(signal()).alias(name) for name, signal in SIGNALS.items())).alias("bins")


def fit_cutoffs(measured: DataFrame, good: DataFrame, key: str = "doc_id", stratum: str = "lang", rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs (stratum, rule, cutoff) from the good documents whose ids `good` holds.

    With confidence 1 - `error`, the rules together reject at most the share `rejected` of good
    documents in every stratum.  A stratum with too few labelled documents to show that gets
    no cutoff (217 are enough at the defaults and four strata).  Null strata form one stratum; null ids are not matched.
    """
    tested = good.select(key).distinct().where(F.pmod(F.xxhash64(key), F.lit(8)) > 0)
    rows = lambda how: measured.join(tested, key, how).select(F.col(stratum).alias("stratum"), _bins())

    # All other documents say how strict a cutoff is: which share of them lies above it.
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.col("bins")[name].alias("bin")) for name in SIGNALS)))
    counted = rows("left_anti").select("stratum", rules.alias("r")).groupBy("stratum", "r.rule", "r.bin").count()
    group = Window.partitionBy("stratum", "rule")
    above = F.coalesce(F.sum("count").over(group.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = counted.select("stratum", "rule", "bin", (above / F.sum("count").over(group)).alias("above"))
    shares = shares.groupBy("stratum", "rule").agg(F.collect_list(F.struct("above", "bin")).alias("shares"))  # BINS + 1 entries at most
    lowest = lambda share: F.array_min(F.transform(F.filter("shares", lambda b: b["above"] <= share), lambda b: b["bin"]))
    levels = shares.select("stratum", "rule", F.array(*(lowest(F.lit(x)) for x in LEVELS)).alias("cutoffs"))

    # A good document passes the first few levels; one level for all rules needs one test a stratum.
    scale = levels.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoffs"))).alias("scale"))
    passed = F.least(*(F.size(F.filter(F.col("scale")[name], lambda c: F.col("bins")[name] <= c)) for name in SIGNALS))
    held = rows("left_semi").alias("a").join(scale.alias("b"), F.col("a.stratum").eqNullSafe(F.col("b.stratum")))
    held = held.select("a.stratum", passed.alias("passed")).groupBy("stratum", "passed").count()
    held = held.groupBy("stratum").agg(F.sum("count").alias("n"), F.collect_list(F.struct("passed", "count")).alias("counts"))
    tests = max(1, held.count())
    failing = lambda level: F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + F.when(c["passed"] <= level, c["count"]).otherwise(0))
    allowed = held.withColumn("most", most_rejected(F.col("n"), rejected, error / tests))
    strictest = F.array_max(F.filter(F.sequence(F.lit(0), F.lit(len(LEVELS) - 1)), lambda level: failing(level) <= F.col("most")))
    chosen = allowed.select("stratum", strictest.alias("level")).where("level is not null")
    return levels.alias("a").join(chosen.alias("b"), F.col("a.stratum").eqNullSafe(F.col("b.stratum"))).select("a.stratum", "rule", F.get("cutoffs", "level").alias("cutoff"))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", failed: str = "failed_rules") -> DataFrame:
    """`measured` with an array column of the rules whose cutoff each document exceeds; an existing column of that name is replaced."""
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    over = F.array_compact(F.array(*(F.when(F.col("bins")[name] > F.col("limits")[name], F.lit(name)) for name in SIGNALS)))
    rows = measured.select(F.struct("*").alias("row"), F.col(stratum).alias("of"), _bins())
    # One short row for each stratum, and each needs a hundred labelled documents or more.
    joined = rows.join(F.broadcast(limits), F.col("of").eqNullSafe(F.col("stratum")), "left")
    return joined.select(*(F.col("row")[c].alias(c) for c in measured.columns if c.lower() != failed.lower()), over.alias(failed))
