"""Separates the article of a web page from its surroundings by a minimum cut.

A page's text falls into blocks. A classifier tells from a block's words, links and
markup what it would cost to call it content or boilerplate; these costs are
the capacities of its edges to the two terminals. Blocks that follow each
other, or have the same parent element, are tied by further edges, so a doubtful block goes
with its neighbours. The maximum flow then gives the cheapest labelling of the page.

The classifier is trained on the blocks whose markup states their role.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import chunks

#: Pages that the classifier is trained on, at most.
TRAINING_PAGES = 2_000
#: Weights before training: constant, doublings of the number of words, quarters of text in links, sentence end, heading, list item.
PRIOR = (-1.5, 0.8, -1.2, 1.0, 0.5, -0.5)
#: Costs are log-odds. The text of a block counts up to TEXT, stated roles always decide, and an article elsewhere on the page speaks against a block without a role.
TEXT, ROLE, ELSEWHERE = 4.0, 8.0, -5.0
#: What it costs to part two blocks: neighbours on the page, and neighbours under one parent.
ADJACENT, SIBLING = 0.5, 1.0

#: Elements without text of their own for a reader.
SILENT = frozenset("button canvas datalist head iframe math noscript object option script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose end tag may be missing, by what begins after them.
ENDED_BY = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")} | {
    tag: ("p",) for tag in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

SURROUNDING_TAGS = frozenset("aside dialog footer form menu nav".split())
SURROUNDING_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Parts of class names and ids that sites give to the surroundings of an article, to the article, and to layout that holds both.
SURROUNDING_NAMES = re.compile(
    r"advert|breadcrumb|comment|consent|cookie|copyright|disclaimer|disqus|footer|masthead|navbar|navigation|newsletter|pagination|popup|recommend|sidebar|signup|sponsor|subscri"
    r"|(?<![a-z])(?:ads?|alert|aside|banner|gdpr|legal|login|menu|modal|nav|notice|notification|pager|promo|promotion|related|repl(?:y|ies)|respond|search|shar(?:e|ing)|social|teaser|toolbar|topbar|widget)(?![a-z])"
)
HEADER_NAMES = re.compile(r"(?<![a-z])header(?![a-z])")
ARTICLE_NAMES = re.compile(r"article|(?<![a-z])(?:content|entry|main|post|story)(?![a-z])")
LAYOUT_NAMES = re.compile(r"(?<![a-z])(?:container|grid|has|layout|no|page|row|with|without|wrap|wrapper)(?![a-z])")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SENTENCE_END = re.compile(r"[.!?…。！？:;][\"'”’»)\]]*$")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_TAG_OF_OPEN_QUOTES = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
_TELLING = re.compile(r"class|hidden|id|role|style", re.I)
#: What these hold is text, whatever it looks like.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("iframe", "script", "style", "textarea", "title")}


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """``(text, "", "")``, ``("<", tag, attributes)`` and ``("</", tag, "")``, without comments and declarations."""
    at, tag_pattern = 0, _TAG
    while at < len(html):
        begin = html.find("<", at)
        text = html[at:] if begin < 0 else html[at:begin]
        if text:
            yield text, "", ""
        if begin < 0:
            return
        mark = html[begin + 1 : begin + 2]
        if html.startswith("<!--", begin):
            at = html.find("-->", begin + 2) + 3
            if at < 3:
                return
        elif mark in ("!", "?") or mark == "/" and not html[begin + 2 : begin + 3].isalpha():
            at = html.find(">", begin) + 1
            if not at:
                return
        elif mark != "/" and not (mark.isascii() and mark.isalpha()):
            yield "<", "", ""
            at = begin + 1
        else:
            found = tag_pattern.match(html, begin)
            if not found:
                tag_pattern = _TAG_OF_OPEN_QUOTES  # a quote is never closed; look for no further ones
                found = tag_pattern.match(html, begin)
                if not found:
                    return
            at, tag = found.end(), found[2].lower()
            yield "<" + found[1], tag, found[3]
            if tag in _RAW and not found[1]:
                end = _RAW[tag].search(html, at)
                if not end:
                    return
                at = end.start()


def _role(tag: str, attributes: dict[str, str], outer: int) -> int:
    """1 inside an article, -1 in its surroundings, 0 where the markup does not tell."""
    if tag in ("html", "body"):
        return 0
    role = attributes.get("role", "").lower()
    if tag == "main" or role == "main":
        return 1
    names = _CAMEL.sub("-", f"{attributes.get('class', '')} {attributes.get('id', '')}").lower()
    article = bool(ARTICLE_NAMES.search(names))
    if tag in SURROUNDING_TAGS or role in SURROUNDING_ROLES or (SURROUNDING_NAMES.search(names) and not LAYOUT_NAMES.search(names)):
        return -1
    if outer <= 0 and not article and (tag == "header" or HEADER_NAMES.search(names)):
        return -1
    if outer == 0 and (tag == "article" or role == "article" or article and not LAYOUT_NAMES.search(names)):
        return 1
    return outer


@dataclass(slots=True)
class _Element:
    """An open element: its role, whether it has text for readers, and the innermost block element, itself or around it."""

    tag: str
    role: int = 0
    silent: bool = False
    block: str = ""
    number: int = 0
    parent: int = 0


def page_blocks(html: str) -> list[tuple[str, int, int, int, str]]:
    """``(text, characters in links, role, number of the parent element, tag)`` of every block of text on a page."""
    blocks, parts = [], []
    now = _Element("")
    around, count, held = [], 0, Counter()  # elements around ``now``, elements so far, open ones by tag
    link, linked = False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, linked, now.role, now.parent, now.block))
        parts.clear()
        linked = 0

    def leave(tag: str) -> None:
        nonlocal now
        done = False
        while not done:
            done = now.tag == tag
            held[now.tag] -= 1
            now = around.pop()

    for text, tag, written in _tokens(html):
        if not tag:
            if not now.silent:
                data = unescape(text) if "&" in text else text
                parts.append(data)
                linked += len(data) * link
            continue
        inline = tag in INLINE
        if not inline:
            end_block()
        if text == "</":
            if tag == "a":
                link = False
            elif held[tag]:
                leave(tag)
            continue
        if tag == "a":
            link = "href" in written.lower()
        elif tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        if now.block in ENDED_BY.get(tag, ()):
            leave(now.block)
        attributes = {}
        if written and _TELLING.search(written):
            attributes = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(written)}
        silent = now.silent or tag in SILENT or "hidden" in attributes or bool(HIDDEN.search(attributes.get("style", "")))
        if not inline:
            count += 1
            opened = _Element(tag, _role(tag, attributes, now.role), silent, tag, count, now.number)
        elif tag != "a" and (silent > now.silent or held[tag]):
            opened = _Element(tag, now.role, silent, now.block, now.number, now.parent)
        else:
            continue  # other inline elements change nothing
        around.append(now)
        now = opened
        held[tag] += 1
    end_block()
    return blocks


def features(block: tuple[str, int, int, int, str]) -> tuple[int, ...]:
    text, linked, _, _, tag = block
    return (1, min((text.count(" ") + 1).bit_length(), 10), min(4, round(4 * linked / len(text))), int(bool(SENTENCE_END.search(text[-5:]))), int(tag in HEADINGS), int(tag in ("li", "td", "th")))


def minimum_cut(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source, by Dinic's maximum flow.

    A node's cost is its capacity from the source, or to the sink if it is
    negative; ties ``(a, b, capacity)`` hold in both directions.
    """
    near: list[list[int]] = [[] for _ in costs]
    to, room = [], []
    for a, b, capacity in ties:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to += (b, a)
        room += (capacity, capacity)
    supply, demand = [max(c, 0.0) for c in costs], [max(-c, 0.0) for c in costs]
    least = 1e-9
    while True:
        level = [0 if s > least else -1 for s in supply]
        queue = [v for v, s in enumerate(supply) if s > least]
        for v in queue:
            for e in near[v]:
                if room[e] > least and level[to[e]] < 0:
                    level[to[e]] = level[v] + 1
                    queue.append(to[e])
        if not any(demand[v] > least for v in queue):
            return [k >= 0 for k in level]
        tried = [0] * len(costs)
        for start in [v for v in queue if level[v] == 0]:
            path, v = [], start
            while supply[start] > least:
                if demand[v] > least:
                    flow = min([supply[start], demand[v], *(room[e] for e in path)])
                    supply[start] -= flow
                    demand[v] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, v = [], start
                elif tried[v] < len(near[v]):
                    e = near[v][tried[v]]
                    if room[e] > least and level[to[e]] == level[v] + 1:
                        path.append(e)
                        v = to[e]
                    else:
                        tried[v] += 1
                elif path:
                    v = to[path.pop() ^ 1]
                    tried[v] += 1
                else:
                    break


def main_text(html: str | None, weights: tuple[float, ...] = PRIOR) -> str:
    """The article's blocks in page order, joined by one space; white space inside them becomes one space."""
    blocks = page_blocks(html or "")
    stated = any(role > 0 for _, _, role, _, _ in blocks)
    costs, ties, last = [], [], {}
    for k, block in enumerate(blocks):
        text = sum(w * x for w, x in zip(weights, features(block)))
        costs.append(max(-TEXT, min(TEXT, text)) + (ROLE * block[2] or ELSEWHERE * stated))
        if k:
            ties.append((k - 1, k, ADJACENT))
        if block[3] in last:
            ties.append((last[block[3]], k, SIBLING))
        last[block[3]] = k
    # Neighbours cannot turn a stated role: when all blocks have one, the cut is known.
    content = [c > 0 for c in costs] if all(abs(c) > 2 * (ADJACENT + SIBLING) for c in costs) else minimum_cut(costs, ties)
    return " ".join(block[0] for block, kept in zip(blocks, content) if kept)


def _seen_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = Counter((*features(b), b[2]) for html in batch.column("html").to_pylist() for b in page_blocks(html or "") if b[2])
        yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in seen], pa.list_(pa.int64())), pa.array(list(seen.values()), pa.int64())], ["seen", "n"])


def train_weights(pages: DataFrame) -> tuple[float, ...]:
    """Logistic regression on blocks of stated role, drawn towards ``PRIOR``; pages without any leave it as it is.

    It reads the ``TRAINING_PAGES`` pages whose ids have the smallest hashes.
    Only counts of different features reach the driver.
    """
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(TRAINING_PAGES).distinct()
    seen = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi").select("html").mapInArrow(_seen_features, "seen array<long>, n long")
    rows = seen.groupBy("seen").agg(F.sum("n").alias("n")).orderBy("seen").collect()
    prior = np.array(PRIOR)
    if not rows:
        return PRIOR
    table, n = np.array([r.seen for r in rows], float), np.array([r.n for r in rows], float)
    x, content = table[:, :-1], table[:, -1] > 0
    for side in (content, ~content):  # both roles weigh the same, as 500 blocks
        n[side] *= 500 / max(n[side].sum(), 500)
    w, hold = prior.copy(), 50.0
    curvature = (x * (n / 4)[:, None]).T @ x + hold * np.eye(len(w))  # never less than the true one, so no step goes too far
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve(curvature, x.T @ (n * (content - p)) - hold * (w - prior))
    return tuple(w.tolist())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page, empty if there is none.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. Character references are decoded. A null page has no text. Rows are
    independent, so repeated ids do no harm; other columns are ignored.
    """
    weights = train_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            texts = [main_text(html, weights) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
