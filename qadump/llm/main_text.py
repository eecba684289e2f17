"""The main text of web pages, separated from menus, notices and adverts by a minimum cut.

A page becomes a row of text blocks.  A classifier gives each block a cost for being called
content and one for being called boilerplate; neighbouring blocks, and blocks under the same
element, pay a price for different labels.  The labels with the least total cost are a minimum
cut of the graph whose terminal edges are the classifier's costs.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.tables import text_table
from qadump.operators.staging import totals

#: Pages that the classifier is fitted on, at most.
TRAINING_PAGES = 2000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(script|style|template|svg|noscript|textarea|iframe|object|math)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r".*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article's text, and those that mark it.
_OUTSIDE = frozenset("nav header footer aside button select option menu dialog head title".split())
#: Parts of lists and tables, whose blocks are as near to the text around as its paragraphs are.
_LISTS = frozenset("ul ol dl li dt dd table thead tbody tfoot tr td th".split())
#: How surely an element or a word marks the article: a name alone is a hint.
_ARTICLE = {"article": 2, "main": 1}
#: What a hint, and an article element, weigh against the classifier's costs.
HINT, MARK = 2.0, 5.0
#: Words in class, id and role attributes that name a part of a page other than its article.
#: They are hints too: "has-sidebar" or "no-comments" may stand at the article itself.
_OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted recommended related replies reply respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe toolbar widget".split())
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story text body".split())
#: Elements whose start ends an open element of the listed kinds.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                      "ol p pre section table ul".split())


@dataclass
class Block:
    """A run of text with no block element inside, and where it stands."""

    text: str
    parent: int
    tag: str
    outside: bool
    article: int
    linked: int
    named: int
    inner: bool
    doubted: bool = False
    features: list[float] = field(default_factory=list)


def _role(tag: str, attributes: str) -> tuple[bool, bool, int]:
    """Whether an element is outside the article, has a word that says so, or is the article."""
    # A form may be a search box, or hold the whole page.
    outside, named, article, hint = tag in _OUTSIDE, tag == "form", _ARTICLE.get(tag, 0), 0
    if attributes and tag not in ("html", "body"):
        for name, value in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
                return True, False, 0
            if name in ("class", "id", "role", "itemprop"):
                words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value)))
                named |= bool(words & _OUTSIDE_WORDS)
                hint |= bool(words & _ARTICLE_WORDS)
    return outside, named, 0 if outside else max(article, int(hint and not named))


def _weigh_names(blocks: list[Block], around: dict[int, int]) -> None:
    """Mark the blocks whose element is named as another part of the page, where that is credible.

    ``around`` has the next named element around each one.  An element with most of the page's
    text is no side part, whatever its name, and neither is an article if the page has no other.
    """
    sizes = dict.fromkeys(around, 0) | {0: 0}
    for b in blocks:
        sizes[b.named] += 0 if b.outside else len(b.text)
    for element in reversed(around):
        sizes[around[element]] += sizes[element]
    for b in blocks:
        b.doubted = b.named > 0 and 2 * sizes[b.named] <= sizes[0]
    if not any(b.article == 2 and not b.outside and not b.doubted for b in blocks):
        for b in blocks:
            b.doubted &= b.article != 2 or b.inner


def split_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without markup, scripts and comments."""
    blocks: list[Block] = []
    # Tag, number of the element, outside, article, next named element, and whether that is in an article.
    stack = [("", 0, False, 0, 0, False)]
    around: dict[int, int] = {}
    text: list[str] = []
    linked, links, elements, at = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            depth = next(i for i in reversed(range(len(stack))) if stack[i][0] not in _INLINE)
            tag, _, outside, article, named, inner = stack[depth]
            outside |= stack[-1][2]
            around_it = next((e[1] for e in reversed(stack[:depth]) if e[0] not in _LISTS), 0)
            blocks.append(Block(joined, around_it, tag, outside, article, min(linked, len(joined)), named, inner))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at:token.start()])
            linked += links and token.start() - at
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
            continue
        if tag not in _INLINE:
            close_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and not (tag in _INLINE and any(e[0] not in _INLINE for e in stack[depth:])):
                del stack[depth:]
                links = sum(e[0] == "a" for e in stack)
        elif tag not in _VOID and not token[4].endswith("/"):
            closes = _CLOSES.get(tag, ()) or ({"p"} if tag in _CLOSES_P else ())
            while len(stack) > 1 and (stack[-1][0] in closes or closes and stack[-1][0] in _INLINE
                                      and any(e[0] in closes for e in stack)):
                stack.pop()
            outside, named, article = _role(tag, token[4])
            elements += 1
            _, _, was_outside, was_article, name, inner = stack[-1]
            outside &= tag != "header" or was_article != 2  # an article's own header has its headline
            if named:
                around[elements], name, inner = name, elements, inner or was_article == 2
            stack.append((tag, elements, outside or was_outside, max(article, was_article), name, inner))
            links = sum(e[0] == "a" for e in stack)
    text.append(page[at:])
    close_block()
    _weigh_names(blocks, around)
    return blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """What the classifier knows of each block: its text, its links and its neighbours' length."""
    words = [b.text.count(" ") + 1 for b in blocks]
    rows = []
    for i, b in enumerate(blocks):
        near = max(words[i - 1] if i else 0, words[i + 1] if i + 1 < len(words) else 0)
        rows.append([1.0, math.log1p(words[i]) / 3, b.linked / len(b.text), float(b.text[-1] in ".!?\"'”»)。"),
                     float(b.tag in ("p", "pre", "blockquote", "h1", "h2", "h3", "h4")), float(b.tag in ("li", "td", "th", "dd", "dt")),
                     math.log1p(near) / 3, float("©" in b.text)])
    return np.array(rows)


def minimum_cut(content: list[float], neighbours: list[dict[int, float]]) -> list[bool]:
    """Which blocks are content in the cheapest labelling.

    ``content[i]`` is the cost of calling block ``i`` boilerplate less that of calling it
    content, and ``neighbours`` has the price of different labels for each pair.  A block that
    outweighs all its undecided neighbours is decided at once, which changes no cheapest
    labelling; the rest is solved by augmenting shortest paths.
    """
    cost, near = list(content), [dict(n) for n in neighbours]
    label: list[bool | None] = [None] * len(cost)
    queue = deque(range(len(cost)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(cost[i]) >= sum(near[i].values()):
            label[i] = cost[i] > 0
            for j, price in near[i].items():
                cost[j] += price if label[i] else -price
                del near[j][i]
                queue.append(j)
            near[i] = {}
    rest = [i for i, x in enumerate(label) if x is None]
    if rest:
        source, sink = len(cost), len(cost) + 1
        room = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            a, b = (source, i) if cost[i] > 0 else (i, sink)
            room[a][b], room[b][a] = abs(cost[i]), room[b].get(a, 0.0)
        while True:
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, free in room[i].items():
                    if free > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                break
            path, j = [], sink
            while j != source:
                path.append((came[j], j))
                j = came[j]
            flow = min(room[i][j] for i, j in path)
            for i, j in path:
                room[i][j] -= flow
                room[j][i] = room[j].get(i, 0.0) + flow
        for i in rest:
            label[i] = i in came
    return [bool(x) for x in label]


def content_blocks(blocks: list[Block], weights: np.ndarray, adjacency: float = 1.0, proximity: float = 3.5) -> list[bool]:
    """Label the blocks of one page.

    Different labels cost ``adjacency`` for blocks that follow each other, and ``proximity`` for
    blocks that follow each other under one element.
    """
    score = describe(blocks) @ weights
    marked = max((b.article for b in blocks if not b.outside and not b.doubted), default=0)
    last_under: dict[int, int] = {}
    near: list[dict[int, float]] = [{} for _ in blocks]
    costs = []
    for i, b in enumerate(blocks):
        for j, price in ((i - 1, adjacency), (last_under.get(b.parent, -1), proximity)):
            if j >= 0 and (blocks[j].outside, blocks[j].doubted, blocks[j].article) == (b.outside, b.doubted, b.article):
                near[i][j] = near[j][i] = near[i].get(j, 0.0) + price
        last_under[b.parent] = i
        # Menus and the like are never content; of an article, markup, words and neighbours decide.
        said = 0.0 if not marked else (MARK if marked == 2 else HINT) * (1 if b.article == marked else -1)
        if b.doubted:
            said = min(said, 0.0) - HINT
        costs.append(float(score[i]) + (-1000.0 if b.outside else said))
    return minimum_cut(costs, near)


def fit_classifier(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> np.ndarray:
    """Weights of a logistic regression that tells content from boilerplate by the text alone.

    Pages whose markup names their parts label their own blocks: what lies in an article
    element is content, what lies in menus, footers or adverts is not.  It is fitted on about
    ``max_pages`` pages picked by their hash.
    """
    share = min(1.0, max_pages / max(1, totals(pages, n=F.count(F.lit(1))).n))
    picked = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for page in batch.column(0):
                blocks = split_blocks(page.as_py() or "")
                article = [b.article == 2 and not b.outside and not b.doubted for b in blocks]
                if any(article):
                    rows += describe(blocks).tolist()
                    labels += article
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.bool_())], ["x", "y"])

    # Equal blocks are counted where they are found, in steps of 1/8, so little is sent.
    counted = picked.select("html").mapInArrow(examples, "x array<double>, y boolean").groupBy(
        F.transform("x", lambda v: F.round(v * 8) / 8).alias("x"), "y").count().toArrow()
    # Where no page names its parts, long unlinked sentences are taken as content.
    weights = np.array([-3.0, 2.0, -4.0, 1.0, 1.0, -1.0, 0.5, -3.0])
    if len(counted):
        x = np.array(counted.column("x").to_pylist())
        y, n = (np.array(counted.column(c).to_pylist(), float) for c in ("y", "count"))
        prior = weights
        pull = 0.05 * n.sum()  # to the prior, since the pages of one crawl are much alike
        for _ in range(25):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (n * (y - p)) - pull * (weights - prior)
            weights = weights + np.linalg.solve((x.T * (n * p * (1 - p) + 1e-9)) @ x + pull * np.eye(x.shape[1]), slope)
    return weights


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """``page_id, url, text, n_chars, n_blocks`` for every row of ``pages``.

    ``text`` holds the content blocks in page order, joined by line feeds; inside a block each
    run of white space is one space, and character references are decoded.  A page that is
    NULL, empty or without content has an empty text.  Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [], []
            for page in batch.column(2):
                blocks = split_blocks(page.as_py() or "")
                labels = content_blocks(blocks, weights) if blocks else []
                texts.append("\n".join(b.text for b, content in zip(blocks, labels) if content))
                sizes.append(len(blocks))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                pa.array([len(t) for t in texts], pa.int64()), pa.array(sizes, pa.int64()),
            ], ["page_id", "url", "text", "n_chars", "n_blocks"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long, n_blocks long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    pages = text_table(spark, folder, "pages")
    return extract_main_text(pages, fit_classifier(pages))
