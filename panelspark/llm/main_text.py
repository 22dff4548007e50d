"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text.  A linear classifier gives every block a cost
for calling it content and one for calling it boilerplate.  These costs are the
capacities from and to the two terminals of a graph; edges between neighbouring
blocks and between blocks of one parent element make it costly to label them
differently.  A maximum flow finds the cheapest labelling of the whole page, so
a short line amid an article stays and a long one in a menu goes.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.tables import read_table

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "head", "title",
          "select", "textarea", "button", "audio", "video"}
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot",
          "thead", "tr", "ul", "caption"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Evidence of enclosing elements for content (positive) or boilerplate (negative).
TAG_WEIGHTS = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0}
ROLE_WEIGHTS = {"main": 3.0, "article": 4.0, "navigation": -9.0, "banner": -9.0, "contentinfo": -9.0, "complementary": -9.0,
                "search": -9.0, "dialog": -9.0, "alert": -9.0, "alertdialog": -9.0, "menu": -9.0, "form": -9.0}
#: Words in class names and ids of boilerplate, and of content.
BOILERPLATE = set("""ad ads adv advert adverts advertisement advertising adsense banner banners breadcrumb breadcrumbs comment
comments commentlist consent cookie cookies copyright disclaimer disqus footer gdpr hidden login masthead menu menus modal nav
navbar navigation newsletter notice notices notification overlay pager pagination popup promo promotion promoted recommended
related reply replies respond share sharing sidebar signin signup skip social sponsor sponsored subscribe subscription tags
toolbar topbar widget widgets outbrain taboola""".split())
#: Parts that pages put inside an article, and words that such ids add to them.
INSERTED = set("""ad ads advert advertisement adsense comment comments commentlist disqus newsletter outbrain promoted recommended
related replies reply respond share sharing sidebar signup social sponsored subscribe taboola""".split())
FILLERS = set("area articles block box container form links list posts section stories wrapper".split())
#: Parts with what readers write, which can be most of a page.
DISCUSSION = set("comment comments commentlist disqus replies reply respond".split())
CONTENT = set("article articlebody content entry main post story text body maintext".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)"
                    r"((?:[^>\"'=]|=\s*\"[^\"]*\"|=\s*'[^']*'|[\"'=])*)(?:>|$)|([^<]+|<)", re.S)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


@dataclass
class Block:
    text: str
    linked: int
    heading: bool
    evidence: float
    parent: int


def _is_slug(tag: str, classes: set[str], words: set[str], in_content: bool) -> bool:
    """Whether an id only repeats the words of a heading, as generators of documents write it.

    Ids of headings do, and those of sections unless all of their words name a
    part of the page.  Within content, "navigation" or "notices" is a topic too."""
    if tag in HEADINGS or "level" in classes:
        return True
    return (tag == "section" or "section" in classes) and not words <= (INSERTED if in_content else BOILERPLATE) | FILLERS


def _words(value: str) -> set[str]:
    return set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()))


def _attributes(text: str) -> list[tuple[str, str]]:
    return [(name.lower(), "".join(values)) for name, *values in _ATTRIBUTE.findall(text)] if text.strip() else []


def _is_hidden(tag: str, attributes: list[tuple[str, str]]) -> bool:
    """Whether an element is not shown at all."""
    return tag in HIDDEN or any(
        name == "hidden" or name == "aria-hidden" and value.lower() == "true"
        or name == "style" and re.search(r"display\s*:\s*none", value.lower()) for name, value in attributes)


@dataclass
class Element:
    tag: str
    attributes: list[tuple[str, str]]
    parent: int
    written: int = 0  # characters outside links, those of elements inside included
    wraps: bool = False
    evidence: float = 0.0

    def weight(self, in_article: bool, in_content: bool) -> float:
        """Evidence of the element itself for its blocks."""
        weight = TAG_WEIGHTS.get(self.tag, 0.0)
        if self.tag == "header" and not in_article:
            weight = -9.0
        classes = {word for name, value in self.attributes if name == "class" for word in _words(value)}
        for name, value in self.attributes:
            if name == "role":
                weight += ROLE_WEIGHTS.get(value.lower(), 0.0)
            elif name in ("class", "id") and self.tag not in ("html", "body", "article", "main"):
                words = _words(value)
                if name == "id" and _is_slug(self.tag, classes, words, in_content):
                    continue
                if words & BOILERPLATE:
                    weight -= 9.0
                elif words & CONTENT:
                    weight += 2.0
        return max(weight, 0.0) if self.wraps else weight


def _weigh(elements: list[Element]) -> None:
    """Find the wrappers and sum the evidence from the outermost element inwards."""
    for element in reversed(elements[1:]):
        elements[element.parent].written += element.written
    for tag in ("article", "main"):
        longest = max((e for e in elements if e.tag == tag), key=lambda e: e.written, default=None)
        while longest and longest.parent:
            longest = elements[longest.parent]
            longest.wraps = True
    if not any(e.tag == "article" for e in elements):
        for element in elements:
            names = set().union(*(_words(value) for name, value in element.attributes if name in ("class", "id")))
            element.wraps |= 2 * element.written > elements[0].written and not names & DISCUSSION
    within = [False] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        around = elements[element.parent]
        within[at] = within[element.parent] or around.tag in ("article", "main")
        # boilerplate inside an article stays boilerplate, an article inside a page part does not
        weight = element.weight(within[at], around.evidence >= TAG_WEIGHTS["main"])
        element.evidence = max(-9.0, min(4.0, around.evidence + weight))


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order.  Unclosed elements end with the element around them."""
    found: list[Block] = []
    elements = [Element("", [], 0)]
    owners: list[int] = []
    stack: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, hidden, number
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            holder = next((n for t, _, n in reversed(stack) if t in BLOCKS and t not in HEADINGS and t != "p"), 0)
            owners.append(stack[-1][2])
            elements[owners[-1]].written += max(0, len(text) - linked)
            found.append(Block(text, linked, any(t in HEADINGS for t, *_ in stack), 0.0, holder))
        parts.clear()
        linked = 0

    def leave(tag: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == tag:
                del stack[depth:]
                return
            if tag not in BLOCKS and stack[depth][0] in BLOCKS:
                return

    at = 0
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = max(token.end(), at + 1)
        closing, tag, attributes, text = token.groups()
        if text is not None:
            if not stack[-1][1]:
                shown = html.unescape(text) if "&" in text else text
                parts.append(shown)
                if any(t == "a" for t, *_ in stack):
                    linked += len(shown.strip())
        elif tag:
            tag = tag.lower()
            if tag in BLOCKS:
                close()
            elif tag in ("br", "td", "th"):
                parts.append(" ")
            if closing:
                leave(tag)
            elif tag not in VOID:
                if tag in BLOCKS and stack[-1][0] in ("p", *HEADINGS) and tag != "hr":
                    leave(stack[-1][0])
                if tag in ("li", "tr", "dd", "dt") and stack[-1][0] == tag:
                    stack.pop()
                if not attributes.rstrip().endswith("/") or tag in BLOCKS:
                    named, (_, hidden, parent) = _attributes(attributes), stack[-1]
                    stack.append((tag, hidden or _is_hidden(tag, named), len(elements)))
                    elements.append(Element(tag, named, parent))
                if tag in RAW:
                    end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                    if tag in HIDDEN:
                        at = end.start() if end else len(page)
    close()
    _weigh(elements)
    for block, owner in zip(found, owners):
        block.evidence = elements[owner].evidence
    return found


def costs(block: Block) -> tuple[float, float]:
    """Costs of labelling a block boilerplate and content: the classifier's evidence for the other label."""
    density = min(1.0, block.linked / len(block.text))
    score = block.evidence + 0.8 * math.log1p(len(block.text) / 40) - 5.0 * (density > 0.5) * density - 0.6
    score += 0.8 * (block.text[-1] in ".!?\"”…") + 0.5 * block.heading
    return max(score, 0.0), max(-score, 0.0)


def cheapest_labels(content: list[float], boilerplate: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Minimum cut: ``True`` for nodes on the content side.

    ``content[i]`` is lost if node ``i`` is boilerplate, ``boilerplate[i]`` if it
    is content, and an edge's weight if its ends differ."""
    n = len(content)
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    source, sink = n, n + 1
    for i, (a, b) in enumerate(zip(content, boilerplate)):
        room[source][i], room[i][source] = a, 0.0
        room[i][sink], room[sink][i] = b, 0.0
    for (i, j), weight in edges.items():
        room[i][j] = room[i].get(j, 0.0) + weight
        room[j][i] = room[j].get(i, 0.0) + weight
    links = [list(r) for r in room]
    while True:
        # distances from the source over edges with room, then flow along shortest paths until none is left
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            i = queue.popleft()
            for j in links[i]:
                if level[j] < 0 and room[i][j] > 1e-9:
                    level[j] = level[i] + 1
                    queue.append(j)
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried, path = [0] * (n + 2), [source]
        while path:
            i = path[-1]
            if i == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[i][j] for i, j in steps)
                for i, j in steps:
                    room[i][j] -= flow
                    room[j][i] += flow
                del path[next(at for at, (i, j) in enumerate(steps, 1) if room[i][j] <= 1e-9):]
                continue
            while tried[i] < len(links[i]):
                j = links[i][tried[i]]
                if level[j] == level[i] + 1 and room[i][j] > 1e-9:
                    path.append(j)
                    break
                tried[i] += 1
            else:
                path.pop()
                if path:
                    tried[path[-1]] += 1


def labels(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The cheapest labelling for blocks with ``scores`` for (positive) or against being content.

    A block whose score outweighs all of its edges keeps its label whatever the
    others are.  Such blocks settle first and pull at their neighbours, so the
    flow runs over the doubtful ones only."""
    score, near = list(scores), [[] for _ in scores]
    for (i, j), weight in edges.items():
        near[i].append((j, weight))
        near[j].append((i, weight))
    pull = [sum(w for _, w in links) for links in near]
    settled = [False] * len(score)
    waiting = list(range(len(score)))
    while waiting:
        i = waiting.pop()
        if not settled[i] and abs(score[i]) > pull[i] + 1e-9:
            settled[i] = True
            for j, weight in near[i]:
                if not settled[j]:
                    score[j] += weight if score[i] > 0 else -weight
                    pull[j] -= weight
                    waiting.append(j)
    doubtful = [i for i, done in enumerate(settled) if not done]
    place = {i: at for at, i in enumerate(doubtful)}
    left = {(place[i], place[j]): w for (i, j), w in edges.items() if i in place and j in place}
    keep = [s > 0 for s in score]
    for i, content in zip(doubtful, cheapest_labels([max(score[i], 0.0) for i in doubtful], [max(-score[i], 0.0) for i in doubtful], left)):
        keep[i] = content
    return keep


def main_text(page: str | None) -> str:
    """Content blocks of a page, joined by an empty line; empty for pages without any."""
    blocks = blocks_of(page or "")
    weighed = [costs(b) for b in blocks]
    if all(not b for _, b in weighed) or all(not a for a, _ in weighed):
        keep = [a > 0 for a, _ in weighed]
    else:
        edges: dict[tuple[int, int], float] = {}
        last: dict[int, int] = {}
        for i, block in enumerate(blocks):
            if i:
                edges[i - 1, i] = 0.3
            if block.parent in last:
                pair = (last[block.parent], i)
                edges[pair] = edges.get(pair, 0.0) + 0.7
            last[block.parent] = i
        keep = labels([a - b for a, b in weighed], edges)
    return "\n\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, repeated and null ids included; null HTML gives empty text."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id bigint, url string, text string, n_chars bigint")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract(read_table(spark, tables_dir, "pages"))
