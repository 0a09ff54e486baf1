"""Lyndon words and runs against plain searches over all stretches.  All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import periodic as P

REPEATED = st.lists(
    st.tuples(st.lists(st.sampled_from("abcA"), min_size=1, max_size=5), st.integers(1, 7), st.integers(0, 4)).map(lambda x: x[0] * x[1] + x[0][: x[2]]), max_size=4
).map(lambda parts: [w for p in parts for w in p])


def _longest_lyndon(s, i):
    whole = [n for n in range(1, len(s) - i + 1) if all(s[i : i + n] < s[i + k : i + n] for k in range(1, n))]
    return max(whole)


def _runs(w):
    found = []
    for start in range(len(w)):
        for period in range(1, (len(w) - start) // 4 + 1):
            end = start + period
            while end < len(w) and w[end] == w[end - period]:
                end += 1
            s = w[start:end]
            smaller = any(all(a == b for a, b in zip(s, s[q:])) for q in range(1, period))
            begun = start > 0 and w[start - 1] == w[start - 1 + period]
            if len(s) >= max(6, 4 * period) and not smaller and not begun:
                found.append((start, len(s), period))
    return found


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=3))
def test_lyndon_lengths(sequences):
    want = [x for s in sequences for x in [0, *(_longest_lyndon(s, i) for i in range(len(s)))]]
    assert P.lyndon_lengths(np.array([x for s in sequences for x in [0, *s]])).tolist() == want


def test_runs_and_collapsed_texts(spark):
    texts = [["x"] * n for n in range(9)]
    collect = lambda words: texts.append(words)
    settings(max_examples=150, deadline=None, database=None)(given(REPEATED)(collect))()
    texts += [[], list("ab") * 3000 + ["end"], list("ababababab") + list("bababababa")]
    rows = [(i, "\t \n".join(w), 1) for i, w in enumerate(texts)] + [(-1, None, 1)]
    found = P.find_repeats(spark.createDataFrame(rows, "id int, text string, Repeats int")).collect()
    assert len(found) == len(rows) and len(found[0]) == 3
    for row in found:
        words, got = texts[row["id"]] if row["id"] >= 0 else [], row[2]
        want = _runs(words) if len(words) < 1000 else [(0, 6000, 2)]
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert got["n_words"] == len(words)
        assert [tuple(r) for r in got["runs"]] == want
        assert got["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_rows(spark):
    assert P.find_repeats(spark.createDataFrame([], "text string")).collect() == []
