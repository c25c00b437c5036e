"""Main text of web pages by the maximum-scoring subsequence of their tokens.

A page is a sequence of words and tags. Words of running text score positive;
tags, and words in menus, adverts and the like, score negative. One linear scan
finds the contiguous run with the highest sum, which lies in the article. The
weights are learned from pages whose article is marked up as such: whenever the
best run differs from the marked one, the weights move towards it.

The text returned is that of the container that holds the best run, without
elements that are never article text, so a short first or last block isn't lost.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.sampling import bounded_sample

#: Labelled pages that the weights are learned from.
LABELLED = 400
ROUNDS = 5

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(?P<close2>/?)(?P<name2>[a-zA-Z][^\s/>]*+)(?P<rest2>[^>]*+)>"""
    r"""|<[/a-zA-Z][^>]*+\Z|(?P<text>[^<]++|<)""",
    re.DOTALL,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
#: Elements that never hold article text.
ASIDE = {"nav", "aside", "footer", "header", "form", "button", "select", "dialog", "menu"}
#: Words that mark such content in a class, id or role of any block, ...
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: ... alone or with words that only say where or how it is shown. "site-footer" is a footer, "footer-story" is a story.
PLACE_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "form", "global", "inner", "items", "left", "links",
    "list", "main", "page", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap",
    "wrapper",
}
MARKED = {"article", "main"}
CONTAINERS = {"html", "body", "article", "main", "section", "div", "td", "center"} | ASIDE
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "th", "caption", "pre",
    "blockquote", "figure", "figcaption", "address", "hr", "details", "summary", "fieldset",
}
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
#: Elements that end where one of these begins, unless another list or table has been opened since.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class Token(NamedTuple):
    kind: str  # what it scores as: word, link, aside, or the tag
    words: int  # 1 for tags
    text: str | None  # None for tags
    block: int  # innermost block; for the tags of a block, the one around it


class Page(NamedTuple):
    tokens: list[Token]
    parents: list[int]  # by block
    names: list[str]
    hidden: list[bool]  # whether the block is never article text


def _is_aside(attributes: str) -> bool:
    """Whether a class, id or role names something other than article text."""
    for m in _LABELS.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            parts = set(filter(None, re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())))
            if parts & ASIDE_WORDS and parts <= ASIDE_WORDS | PLACE_WORDS:
                return True
    return False


def parse(source: str | None, by_label: bool = True) -> Page:
    """Tokens of a page with their blocks. Unclosed and stray tags are tolerated, as browsers do.

    Blocks are hidden by their tag and, with by_label, by their class, id or role; but a label never hides all
    marked articles of a page. Takes time in proportion to the page, however deeply it is nested.
    """
    source = source or ""
    found: list[tuple[str, int, str | None, int]] = []
    parents, names, tagged, labelled, marked = [-1], [""], [False], [False], [False]
    stack, opened, links, at = [0], Counter(), 0, 0

    def close(depth: int) -> None:
        opened.subtract(names[block] for block in stack[depth:])
        del stack[depth:]

    while at < len(source):
        m = _TOKEN.match(source, at)
        at = m.end()
        if m["text"] is not None:
            text = html.unescape(m["text"])
            found.append(("link" if links else "word", len(text.split()), text, stack[-1]))
            continue
        name = (m["name"] or m["name2"] or "").lower()
        if not name:
            continue
        closing = bool(m["close"] or m["close2"])
        if not closing and name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in BLOCKS and name not in VOID:
            if closing:
                if opened[name]:
                    depth = len(stack) - 1
                    while names[stack[depth]] != name:
                        depth -= 1
                    close(depth)
            else:
                while names[stack[-1]] == "p" or name in ENDED_BY.get(names[stack[-1]], ()):
                    close(len(stack) - 1)
                around, attributes = stack[-1], m["rest"] or m["rest2"] or ""
                parents.append(around)
                names.append(name)
                in_article = marked[around]
                tagged.append(name in ASIDE and not (name == "header" and in_article))
                labelled.append(by_label and name not in ("html", "body", "article", "main") and bool(attributes)
                                and _is_aside(attributes))
                marked.append(in_article or name in MARKED)
                stack.append(len(names) - 1)
                opened[name] += 1
                found.append((f"<{name}", 1, None, around))
                continue
        found.append((f"</{name}" if closing else f"<{name}", 1, None, stack[-1]))
    articles = [0] * len(names)  # outermost marked blocks within each block
    for block in range(len(names) - 1, 0, -1):
        articles[block] = 1 if marked[block] and not marked[parents[block]] else articles[block]
        articles[parents[block]] += articles[block]
    hidden = [False]
    for block in range(1, len(names)):
        holds_all = articles[block] == articles[0] > 0 and not marked[block]
        hidden.append(hidden[parents[block]] or tagged[block] or labelled[block] and not holds_all)
    tokens = [Token("aside" if text is not None and hidden[b] else kind, n, text, b) for kind, n, text, b in found]
    return Page(tokens, parents, names, hidden)


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum; (0, 0) if none is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def _scores(tokens: list[Token], weights: Mapping[str, float]) -> list[float]:
    return [t.words * weights.get(t.kind, weights["<"]) for t in tokens]


#: Weights that learning starts from.
START = {"word": 1.0, "link": -0.5, "aside": -1.0, "<": -0.2}


def learn_weights(pages: list[str | None], start: Mapping[str, float] = START) -> dict[str, float]:
    """Weights per kind of token, from pages with exactly one marked article; the others are ignored.

    Words of running text keep a positive weight and everything else a negative
    one. Tags that no page shows weigh as much as "<".
    """
    weights = dict(start)
    total = Counter(weights)
    labelled = []
    for page in map(parse, pages):
        marked = {i for i, name in enumerate(page.names) if name in MARKED and page.parents[i] >= 0}
        if len(marked) != 1:
            continue
        for i, parent in enumerate(page.parents):
            if parent in marked:
                marked.add(i)
        inside = [i for i, t in enumerate(page.tokens) if t.block in marked and t.words and t.text is not None]
        if inside:
            labelled.append((page.tokens, (inside[0], inside[-1] + 1)))
    steps = 1
    for _ in range(ROUNDS):
        for tokens, (first, last) in labelled:
            a, b = best_run(_scores(tokens, weights))
            if (a, b) != (first, last):
                change = Counter()
                for t in tokens[first:last]:
                    change[t.kind] += t.words
                for t in tokens[a:b]:
                    change[t.kind] -= t.words
                size = sum(abs(n) for n in change.values()) or 1
                for kind, n in change.items():
                    value = weights.get(kind, weights["<"]) + n / size
                    weights[kind] = max(value, 0.1) if kind == "word" else min(value, -0.01)
            total.update(weights)
            steps += 1
    return {kind: value / steps for kind, value in total.items()}


def main_text(source: str | None, weights: Mapping[str, float]) -> str:
    """The article's blocks, joined by line feeds; white space inside a block becomes one space."""
    page = parse(source)
    run = best_run(_scores(page.tokens, weights))
    if run == (0, 0):  # no text but in blocks with the label of an aside: then these labels mean something else
        page = parse(source, by_label=False)
        run = best_run(_scores(page.tokens, weights))
    shown = [i for i in range(*run) if page.tokens[i].words and page.tokens[i].text is not None
             and not page.hidden[page.tokens[i].block]]
    if not shown:
        return ""
    depths = [0]
    for parent in page.parents[1:]:
        depths.append(depths[parent] + 1)
    # On the way from the first to the last word of the run, the outermost block passed is the one that holds them all.
    top = min((t.block for t in page.tokens[shown[0]:shown[-1] + 1]), key=depths.__getitem__)
    around = top
    while around > 0 and page.names[around] not in MARKED:
        around = page.parents[around]
    if around > 0:
        top = around
    while top > 0 and page.names[top] not in CONTAINERS:
        top = page.parents[top]
    inside = [top == 0]
    for block, parent in enumerate(page.parents[1:], 1):
        inside.append(block == top or inside[parent])
    blocks, block = [], []
    for t in page.tokens:
        if t.text is None:
            if t.kind.lstrip("</") in BLOCKS:
                blocks.append("".join(block))
                block = []
            elif t.kind == "<br":
                block.append(" ")
        elif inside[t.block] and not page.hidden[t.block]:
            block.append(t.text)
    blocks.append("".join(block))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def fit_weights(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", labelled: int = LABELLED
) -> dict[str, float]:
    """Weights from about `labelled` pages with a marked article, chosen by a hash of their id."""
    marked = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).where(
        F.lower("html").rlike("<(article|main)[ >]")
    )
    return learn_weights([r["html"] for r in bounded_sample(marked, "id", labelled).collect()])


def extract_text(
    pages: DataFrame, weights: Mapping[str, float], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """(id, url, text, n_chars) per page; null, empty and text-less pages have an empty text.

    Rows that repeat an id, or whole rows, give a row each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source, weights) for source in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())
            ], names=["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col))
    return rows.mapInArrow(extract, "id long, url string, text string, n_chars long").withColumnsRenamed(
        {"id": id_col, "url": url_col}
    )
