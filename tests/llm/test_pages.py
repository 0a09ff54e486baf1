"""Main text of web pages and the minimum cut behind it.  All pages are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import extraction as X

LONG = "The council voted on Tuesday to rebuild the old bridge, which had been closed to traffic since the flood of last spring."


def _cost(supply, ties, side):
    return sum(abs(s) for s, c in zip(supply, side) if (s > 0) != c and s) + sum(w for a, b, w in ties if side[a] != side[b])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-9, 9), max_size=7), st.data())
def test_cut_is_the_cheapest_labelling(supply, data):
    pairs = list(itertools.combinations(range(len(supply)), 2))
    ties = [(a, b, data.draw(st.integers(1, 6))) for a, b in pairs if data.draw(st.booleans())]
    best = min(_cost(supply, ties, c) for c in itertools.product([True, False], repeat=len(supply)))
    assert _cost(supply, ties, X.minimum_cut(supply, ties)) == best


PAGES = {
    "marked": (
        f"""<html><head><title>T</title><style>p{{}}</style><script>if (a<b) document.write("</p><p>no</p>")</script></head><body class="with-sidebar">
        <header><h2>Daily News</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/b>Business</a></ul></nav>
        <div class="cookie-notice">We use cookies. <button>OK</button></div>
        <article><header><h1>A  bridge &amp; a&nbsp;flood</h1></header><p>{LONG}<div class="ad">Buy now. It is a very good offer, really, and you should not miss it at all.</div><p>Yes.</p>
        <!-- <p>hidden</p> --><p style="display: none">tracking</p><p>{LONG} <b>Bold</b><i>er</i>.<br>Next</article>
        <section id="comments"><article><p>{LONG} I do not agree at all with that, to be honest.</p></article></section>
        <aside><p>{LONG}</p></aside><form><label>Your name</label></form><footer>&copy; Daily News</footer></body></html>""",
        f"A bridge & a flood\n{LONG}\nYes.\n{LONG} Bolder. Next",
    ),
    "unmarked": (
        f"""<body><table><tr><td><a href=1>Home</a><td><a href=2>Sport</a><td><a href=3>Weather</a></table>
        <div><div>{LONG}</div><div>No one was hurt.</div><div>{LONG}</div></div>
        <div><a href=4>About us</a></div><div><a href=5>Contact</a></div><div><a href=6>Terms</a></div>""",
        f"{LONG}\nNo one was hurt.\n{LONG}",
    ),
    "form around all": (f'<form id="aspnetForm"><div class="menu"><a href=1>Home</a></div><article><p>{LONG}</p></article></form>', LONG),
    "plain": (LONG, LONG),
    "cut off": (f"<article><p>{LONG}</p><p class='x", LONG),
    "quoted": (f'<article><p title="a > b">{LONG} 1 < 2 and 3 > 2.</p></article>', f"{LONG} 1 < 2 and 3 > 2."),
    "only menus": ("<nav><a href=1>Home</a></nav><footer>Imprint</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = spark.createDataFrame([(k, html, "old") for k, (html, _) in PAGES.items()], "name string, html string, Text string")
    found = X.extract_text(rows, X.fit_block_odds(rows.limit(0)))
    assert [c.lower() for c in found.columns] == ["name", "html", "text"]
    return {r[0]: r[2] for r in found.collect()}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_costs_are_learned_from_marked_pages(spark):
    # Made-up pages on which short lines are the text and long ones the adverts.
    html = "<article>" + "<p>Ho.</p>" * 30 + "</article><aside>" + f"<p>{LONG}</p>" * 30 + "</aside>"
    odds = X.fit_block_odds(spark.createDataFrame([(html,)] * 4, "html string"))
    assert odds[X._kind("Ho.", 0)] > 1 and odds[X._kind(LONG, 0)] < -1
    assert np.isfinite(odds).all()


@pytest.mark.parametrize("html", ["<div>" * 20000 + "x", '<a b="' * 20000, "<p>a<p><span>b" * 10000, "<" * 20000, "<!--" * 20000, "</p>" * 20000])
def test_broken_markup_takes_no_longer(html):
    X.main_text(X.read_page(html), np.zeros(X.KINDS))
