"""Main text of web pages, by a minimum cut between content and boilerplate.

A page becomes blocks of text.  Two costs for each block, of calling it content and of calling it boilerplate, are its
capacities to the two ends of a network; neighbouring blocks and blocks of one element are tied by further edges, the
stronger the closer they are in the document tree.  The maximum flow finds the cheapest labelling as a whole, so that a short line
between paragraphs stays with them.  The costs come from what the markup says and from how often blocks
of the same length, links and punctuation are content where the markup does say it.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z",
    re.DOTALL,
)
_SAID = re.compile(r"""(?:^|[\s"'])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|$)""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes")}

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never part of a page's text.
_UNSEEN = set("head template svg canvas audio video object applet map datalist select button".split())
#: An open element of the second kind ends where one of the first begins, unless a third lies between.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, _BLOCK),
}

_MAIN, _OPEN, _WRAPPED, _ASIDE = 1, 0, -1, -2  # main text; not said; aside unless main text begins inside; aside for good
_TAGS = {"article": _MAIN, "main": _MAIN, "nav": _ASIDE, "aside": _ASIDE, "footer": _ASIDE, "menu": _ASIDE, "dialog": _ASIDE, "form": _WRAPPED, "header": _WRAPPED, "search": _ASIDE}
_ROLES = {"main": _MAIN, "article": _MAIN, "navigation": _ASIDE, "banner": _WRAPPED, "contentinfo": _ASIDE, "complementary": _ASIDE, "search": _ASIDE, "dialog": _ASIDE, "alert": _ASIDE, "menu": _ASIDE, "form": _WRAPPED}
_MAIN_WORDS = set("article story post entry content main".split())
_COMMENT_WORDS = set("comment comments disqus respond replies reply".split())
_ASIDE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promoted promotion banner cookie cookies consent gdpr notice notices "
    "notification alert newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead "
    "related recommended share sharing social pagination pager popup modal overlay paywall widget toolbar search copyright disclaimer".split()
)
_TOP_WORDS = set("header top topbar".split())
#: With one of these, a name like "content-with-sidebar" speaks of the layout around the text.
_LAYOUT_WORDS = set("wrap wrapper layout container with has no page".split())


class _Element:
    __slots__ = ("name", "side", "unseen", "last", "linked")

    def __init__(self, name: str, side: int, unseen: bool, linked: bool) -> None:
        self.name, self.side, self.unseen, self.linked = name, side, unseen, linked
        self.last = -1  # the last block right inside


@dataclass
class Page:
    """Blocks of a page in order: text, kind (see `_kind`), what the markup says, and the ties between them."""

    texts: list[str]
    kinds: list[int]
    sides: list[int]
    ties: list[tuple[int, int, int]]


def _side(name: str, attributes: str, within: _Element) -> tuple[int, bool]:
    """What an element says of the text inside, given what its parent says, and whether it is hidden."""
    side, hidden, comments = _TAGS.get(name, _OPEN), False, False
    if name == "header" and within.side == _MAIN:
        side = _OPEN  # the title of the article
    if attributes:
        for key, *value in _SAID.findall(attributes):
            key, value = key.lower(), "".join(value)
            if key == "role":
                side = _ROLES.get(value.strip().lower(), side)
            elif key in ("class", "id"):
                parts = {p.lower() for p in _PARTS.findall(value)}
                if parts & _COMMENT_WORDS:
                    comments = True
                elif name in ("article", "main", "body", "html") or parts & _LAYOUT_WORDS:
                    continue
                elif parts & _ASIDE_WORDS:
                    side = _ASIDE
                elif parts & _TOP_WORDS and within.side != _MAIN:
                    side = min(side, _WRAPPED)
                elif side == _OPEN and parts & _MAIN_WORDS and within.side == _OPEN:
                    side = _MAIN
            else:
                hidden |= key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and bool(_HIDDEN.search(value))
    if name not in _BLOCK:
        side = within.side
    elif comments:
        side = _ASIDE
    elif name == "main":
        side = _MAIN
    elif within.side == _ASIDE or side == _OPEN or within.side == _WRAPPED and side == _MAIN and name != "article":
        side = within.side
    return side, hidden


def _kind(text: str, linked: int) -> int:
    """One of 48 kinds of blocks: by length, share of links, and whether the text ends like a sentence."""
    share = 0 if linked == 0 else 1 if 2 * linked < len(text) else 2
    return min(len(text).bit_length() - 1, 7) * 6 + share * 2 + (text[-1] in ".!?…:;\"'”»)")


KINDS = 48


def read_page(html: str) -> Page:
    """The text blocks of a page.  Never fails: markup that is cut off or wrongly nested is read as browsers do, roughly."""
    page = Page([], [], [], [])
    root = _Element("", _OPEN, False, False)
    stack, opened = [root], {}
    words: list[str] = []
    linked = low = depth = 0  # low: the least depth since the last block

    def flush() -> None:
        nonlocal words, linked, low, depth
        text = " ".join("".join(words).split()) if words else ""
        words = []
        if text:
            at, holder = len(page.texts), next(e for e in reversed(stack) if e.name in _BLOCK or e is root)
            page.texts.append(text)
            page.kinds.append(_kind(text, linked))
            page.sides.append(holder.side)
            if at:
                page.ties.append((at - 1, at, max(1, 12 // (1 + max(0, depth - low) + max(0, len(stack) - low)))))
            if 0 <= holder.last < at - 1:
                page.ties.append((holder.last, at, 6))
            holder.last, low, depth = at, len(stack), len(stack)
        linked = 0

    def close(upto: int) -> None:
        nonlocal low
        for e in stack[upto:]:
            opened[e.name] -= 1
        del stack[upto:]
        low = min(low, len(stack))

    def say(text: str) -> None:
        nonlocal linked
        here = stack[-1]
        if text and not here.unseen:
            if "&" in text:
                text = unescape(text)
            words.append(text)
            if here.linked:
                linked += len(text)

    at, end = 0, len(html)
    while at < end:
        found = _TOKEN.search(html, at)
        if not found:
            break
        say(html[at : found.start()])
        at = found.end()
        name = found[2]
        if not name:
            continue
        name = name.lower()
        block = name in _BLOCK
        if found[1]:
            if block:
                flush()
            if opened.get(name):
                k = len(stack) - 1
                while stack[k].name != name and (block or stack[k].name not in _BLOCK):
                    k -= 1
                if stack[k].name == name:
                    close(k)
            continue
        if name == "br" or name == "img":
            say(" ")
        if name in _RAW_END:
            closing = _RAW_END[name].search(html, at)
            at = closing.start() if closing else end
            continue
        if block:
            flush()
            if opened.get("p"):
                k = max(k for k, e in enumerate(stack) if e.name == "p") if stack[-1].name != "p" else len(stack) - 1
                close(k)
        if name in _ENDED_BY and opened:
            ended, barred = _ENDED_BY[name]
            k = len(stack) - 1
            while k > 0 and stack[k].name not in barred and stack[k].name not in ended:
                k -= 1
            if k > 0 and stack[k].name in ended:
                close(k)
        if name in _VOID:
            continue
        within = stack[-1]
        side, hidden = _side(name, found[3], within)
        stack.append(_Element(name, side, within.unseen or hidden or name in _UNSEEN, within.linked or name == "a"))
        opened[name] = opened.get(name, 0) + 1
    else:
        at = end
    say(html[at:])
    flush()
    return page


def minimum_cut(supply: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    A node is tied to the source with capacity `supply` where that is positive, else to the sink with its negative; `ties`
    are (node, node, capacity) both ways.  Dinic's maximum flow: distances to the sink from a breadth-first
    search, then flow along shortest paths only, until the sink is out of reach.  Of equally small cuts, that with the
    most nodes on the source's side.
    """
    n = len(supply)
    head: list[list[int]] = [[] for _ in range(n)]
    to, room = [], []
    for a, b, capacity in ties:
        head[a].append(len(to))
        head[b].append(len(to) + 1)
        to += (b, a)
        room += (capacity, capacity)
    left, drain = [max(0, s) for s in supply], [max(0, -s) for s in supply]
    while True:
        # Steps to a node that still drains, against the direction of flow.
        far = [n] * n
        queue = deque(i for i in range(n) if drain[i])
        for i in queue:
            far[i] = 0
        while queue:
            i = queue.popleft()
            for e in head[i]:
                j = to[e]
                if far[j] == n and room[e ^ 1]:
                    far[j] = far[i] + 1
                    queue.append(j)
        starts = [i for i in range(n) if left[i] and far[i] < n]
        if not starts:
            return [f == n for f in far]
        turn = [0] * n
        for start in starts:
            path, i = [], start
            while left[start]:
                if far[i] == 0 and drain[i]:
                    flow = min(left[start], drain[i], *(room[e] for e in path))
                    left[start] -= flow
                    drain[i] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, i = [], start
                    continue
                while turn[i] < len(head[i]):
                    e = head[i][turn[i]]
                    if room[e] and far[to[e]] == far[i] - 1:
                        break
                    turn[i] += 1
                else:
                    if not path:
                        break
                    i = to[path.pop() ^ 1]
                    turn[i] += 1
                    continue
                path.append(e)
                i = to[e]


#: Costs in tenths of a unit of log odds: what the markup says outweighs the looks of a block.
_SAYS = {_MAIN: 40, _OPEN: 0, _WRAPPED: -60, _ASIDE: -80}
_LOOKS = 20


def main_text(page: Page, odds: np.ndarray) -> str:
    """The blocks that a minimum cut calls content, joined by line ends; `odds` are log odds for each kind of block."""
    looks = np.clip(10 * odds, -_LOOKS, _LOOKS).round().astype(int)
    supply = [int(looks[k]) + _SAYS[s] for k, s in zip(page.kinds, page.sides)]
    return "\n".join(t for t, content in zip(page.texts, minimum_cut(supply, page.ties)) if content)


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, KINDS), np.int64)
    for batch in batches:
        for html in batch.column(0):
            page = read_page(html.as_py())
            for kind, side in zip(page.kinds, page.sides):
                if side != _OPEN:
                    seen[int(side == _MAIN), kind] += 1
    content, kind = np.nonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(content), pa.array(seen[content, kind])], ["kind", "content", "n"])


def fit_block_odds(pages: DataFrame, html: str = "html", sample: int = 2000) -> np.ndarray:
    """Log odds that a block of each kind is content, counted where the markup says whether it is.

    About `sample` pages are read, chosen by a hash.  Ten made-up blocks of each kind stand in for what the sample lacks:
    long text without links is content, short text and links are not.
    """
    rows = pages.where(F.col(html).isNotNull()).select(html)
    part = min(1.0, sample / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64(html), F.lit(1 << 20)) < part * (1 << 20))
    kind = np.arange(KINDS)
    likely = np.clip(0.1 + 0.11 * (kind // 6) + 0.1 * (kind % 2) - 0.35 * (kind % 6 // 2), 0.05, 0.95)
    seen = np.stack([10 * (1 - likely), 10 * likely])
    for row in rows.mapInArrow(_count_kinds, "kind long, content long, n long").groupBy("kind", "content").agg(F.sum("n").alias("n")).collect():
        seen[row["content"], row["kind"]] += row["n"]
    return np.log(seen[1] / seen[0])


def extract_text(pages: DataFrame, odds: np.ndarray, html: str = "html", text: str = "text") -> DataFrame:
    """`pages` with the main text of each page, without menus, headers, footers, adverts, forms, scripts and comments.

    Blocks stand in page order, one to a line, with character references decoded and white space made single spaces.
    Null and empty pages, and pages without main text, give an empty text.  An existing column named `text` is replaced.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(read_page(page.as_py() or ""), odds) for page in batch], pa.string())

    return pages.withColumn(text, F.arrow_udf(extract, "string").asNondeterministic()(F.col(html)))
