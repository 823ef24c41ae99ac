"""Main text of web pages by scoring the element tree.

Every run of text between block elements is a paragraph. It earns points for its length and its
commas and passes them to the element that holds it and, by half, to the one around that. An
element's points are discounted by the share of its text that sits in links; the best one, or the
article around it, is the container of the main text. Its siblings belong to it if they have a good
score of their own, or are headings or paragraphs. What is never article text (menus, forms, adverts,
comments) is left out wherever it stands, unless it holds the page's only article. Of a header
inside an article, the headings stay.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import text_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that a new one of the same group closes, up to the nearest of the listed parents.
CLOSED_BY_NEXT = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                  "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
                  "option": ({"option"}, {"select"})}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that are parts of a text, not containers of one.
TEXT_PARTS = HEADINGS | {"p", "pre", "blockquote", "ul", "ol", "li", "dl", "dt", "dd", "figure", "figcaption"}
NEVER_TEXT = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head", "object", "noscript",
              "template", "svg", "select"}
#: Classes, ids and roles that mark what isn't article text, alone or joined with each other and ``PLACES``.
NEVER_NAMES = {
    "ad", "ads", "adsense", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo",
    "promoted", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget", "contentinfo", "complementary"}
PLACES = {"site", "page", "main", "global", "top", "bottom", "left", "right", "primary", "secondary", "list", "box", "bar",
          "section", "area", "wrapper", "wrap", "container", "block", "inner", "links", "form"}
CONTAINERS = {"article", "main"}

#: Share of the best element's score from which its siblings are kept.
SIBLING_SHARE = 0.2
#: Share of link text from which a heading, paragraph or list beside the best element is a menu.
MOSTLY_LINKS = 0.5


KEPT, ARTICLE_HEADER, LEFT_OUT = range(3)


def _never_named(attrs: str) -> bool:
    names = " ".join(x for found in NAMES.findall(attrs) for x in found).lower().split()
    parts = [set(re.findall("[a-z]+", name)) for name in names]
    return any(p <= NEVER_NAMES | PLACES and not p.isdisjoint(NEVER_NAMES) for p in parts)


class _Tree:
    """Elements in page order: parent, tag, nearest block, whether left out, points, characters, those in links."""

    def __init__(self, spared: frozenset[int]) -> None:
        self.spared = spared
        self.parent, self.tag, self.block, self.out = [-1], [""], [0], [KEPT]
        self.in_article = [False]
        self.points, self.chars, self.link_chars = [0.0], [0], [0]
        self.blocks: list[tuple[int, str]] = []

    def add(self, parent: int, tag: str, attrs: str) -> int:
        node, out = len(self.tag), self.out[parent]
        if out == ARTICLE_HEADER and tag in HEADINGS:
            out = KEPT
        if node not in self.spared:
            if tag == "header" and self.in_article[parent]:
                out = max(out, ARTICLE_HEADER)
            elif tag in NEVER_TEXT or (tag not in CONTAINERS | HEADINGS | {"html", "body"} and _never_named(attrs)):
                out = LEFT_OUT
        self.parent.append(parent)
        self.tag.append(tag)
        self.block.append(self.block[parent] if tag in INLINE else node)
        self.out.append(out)
        self.in_article.append(self.in_article[parent] or tag in CONTAINERS)
        self.points.append(0.0)
        self.chars.append(0)
        self.link_chars.append(0)
        return node

    def add_block(self, node: int, text: str, link_chars: int) -> None:
        self.blocks.append((node, text))
        self.chars[node] += len(text)
        self.link_chars[node] += min(link_chars, len(text))
        points = (len(text) >= 25) + text.count(",") + min(len(text) / 100, 3)
        while self.tag[node] in TEXT_PARTS:
            node = self.parent[node]
        self.points[node] += points
        if node:
            self.points[self.parent[node]] += points / 2

    def add_up(self) -> None:
        """Count the characters of an element's children as its own."""
        for node in range(len(self.tag) - 1, 0, -1):
            self.chars[self.parent[node]] += self.chars[node]
            self.link_chars[self.parent[node]] += self.link_chars[node]

    def link_share(self, node: int) -> float:
        return self.link_chars[node] / max(self.chars[node], 1)

    def score(self, node: int) -> float:
        return self.points[node] * (1 - self.link_share(node))

    def ancestors(self, node: int) -> Iterator[int]:
        while node > 0:
            yield node
            node = self.parent[node]


def _parse(page: str, spared: frozenset[int] = frozenset()) -> _Tree:
    tree, stack, opened = _Tree(spared), [0], Counter()
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tree.add_block(tree.block[stack[-1]], text, linked)
        parts.clear()
        linked = 0

    def close(upto: int) -> None:
        if any(tree.tag[n] not in INLINE for n in stack[upto:]):
            flush()
        opened.subtract(tree.tag[n] for n in stack[upto:])
        del stack[upto:]

    def add_text(text: str) -> None:
        nonlocal linked
        if text and tree.out[stack[-1]] == KEPT:
            parts.append(text)
            linked += len(text) if opened["a"] else 0

    for m in MARKUP.finditer(page):
        add_text(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if m["end"]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if tree.tag[stack[i]] == tag))
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            parts.append(" ")
            continue
        if tag == "svg" and m["attrs"].endswith("/"):
            continue
        if tag not in INLINE:
            same, within = CLOSED_BY_NEXT.get(tag, ({"p"}, {"table", "button"}))
            if any(opened[t] for t in same):
                for i in range(len(stack) - 1, 0, -1):
                    if tree.tag[stack[i]] in within:
                        break
                    if tree.tag[stack[i]] in same:
                        close(i)
                        break
            flush()
        node = tree.add(stack[-1], tag, m["attrs"])
        if tag in INLINE and tree.out[node] and not tree.out[stack[-1]]:
            parts.append(" ")
        stack.append(node)
        opened[tag] += 1
    add_text(page[at:])
    flush()
    tree.add_up()
    return tree


def _around_article(tree: _Tree) -> frozenset[int]:
    """Elements that would be left out although they hold the page's only article, or its headline in a form."""
    for tags, may_spare in ((CONTAINERS, lambda t: t == "form" or t not in NEVER_TEXT), ({"h1"}, lambda t: t == "form")):
        found = [n for n, tag in enumerate(tree.tag) if tag in tags]
        if found:
            around = [n for n in tree.ancestors(tree.parent[found[0]]) if tree.out[n] == LEFT_OUT]
            if all(tree.out[n] == LEFT_OUT for n in found) and all(may_spare(tree.tag[n]) for n in around):
                return frozenset(around)
            break
    return frozenset()


def main_text(page: str | None) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    tree = _parse(page or "")
    spared = _around_article(tree)
    if spared:
        tree = _parse(page or "", spared)
    if not tree.blocks:
        return ""
    best = max(range(len(tree.tag)), key=lambda n: (tree.score(n) if tree.tag[n] != "html" else 0, -n))
    kept = {next((n for n in tree.ancestors(best) if tree.tag[n] in CONTAINERS), best)}
    if kept == {best} and best and tree.tag[best] not in CONTAINERS | {"body"}:
        least = SIBLING_SHARE * tree.score(best)
        kept |= {n for n in range(1, len(tree.tag)) if tree.parent[n] == tree.parent[best] and (
            tree.score(n) >= least or (tree.tag[n] in TEXT_PARTS and tree.link_share(n) < MOSTLY_LINKS))}
    inside = [False] * len(tree.tag)
    for n in range(len(tree.tag)):
        inside[n] = n in kept or (n > 0 and inside[tree.parent[n]])
    return "\n".join(text for n, text in tree.blocks if inside[n])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``html``).

    Null, empty and text-free pages have an empty text; rows may repeat. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(text_table(spark, base_dir, "pages"))
