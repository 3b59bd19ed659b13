"""Extract the main text of web pages: flat text blocks, classified by a small decision tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import runs

#: Elements whose content is never text.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)",
    re.IGNORECASE | re.DOTALL)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/a-zA-Z][^<>]*>")
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold what surrounds an article, and words for it in class names.
ASIDE = frozenset("nav footer header aside form menu button dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Those of them that parts of an article have in their names too, as in "share-price" or "related-work", and the words
#: that stand beside them in the names of surroundings.
SHARED_NAMES = frozenset("menu related share sharing social".split())
BESIDE = frozenset(
    "area article articles bar block bottom box btn button buttons card cards container content count counts email entry facebook "
    "follow footer group icon icons inner item items left links link list main media module more nav network networks news page "
    "panel post posts primary print reading right row section stories story text this title tools top topics twitter whatsapp "
    "widget wrap wrapper".split())
#: Those of them that layouts also give to what holds the whole page, as in "no-sidebar".
WRAPPER_NAMES = re.compile(
    r"^<form>$|(?:^|[_-])(?:ads?|banner|footer|header|menu|nav|navbar|navigation|sidebar|toolbar|widget)(?:$|[_-])", re.IGNORECASE)
#: Words outside links that make a block running text.
RUNNING = 10
#: Elements and class names that hold an article.
MAIN = frozenset("article main".split())
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.IGNORECASE)


class Block(NamedTuple):
    """A stretch of text without block-level markup."""

    text: str
    words: int
    link_words: int
    aside: bool
    main: bool


def _marks_surroundings(name: str, in_article: bool) -> bool:
    """Whether a class name speaks of surroundings. Within an article, a header is that of the article or of a
    section, and a word such as "share" only counts alone or beside words that say nothing else."""
    name = name.lower()
    if in_article:
        parts = [x for x in re.split("[_-]+", name.replace("header", "")) if x]
        name = "-".join(x for x in parts if x not in SHARED_NAMES or all(y in SHARED_NAMES or y in BESIDE for y in parts))
    return bool(ASIDE_NAMES.search(name))


def _is_wrapper(mark: str, wrappers: set[str]) -> bool:
    """Whether a mark is one of the wrappers, or only adds to its name what says nothing of surroundings."""
    return mark in wrappers or any(mark.startswith(x) and not ASIDE_NAMES.search(mark[len(x) :]) for x in wrappers)


def _wrappers(blocks: list[Block], marks: list[list[str]], in_article: list[bool]) -> set[str]:
    """The marks of surroundings that stand on what holds the article itself.

    If all of a page's articles are marked (or all running text, on a page without such an element), the marks over
    most of the text are wrong, and are taken away until an article is free.
    """
    own = [b.words - b.link_words for b in blocks]
    articles = in_article if any(in_article) else [n >= RUNNING for n in own]
    wrappers: set[str] = set()
    while not any(a and all(_is_wrapper(x, wrappers) for x in m) for a, m in zip(articles, marks)):
        held: Counter[str] = Counter()
        for n, m in zip(own, marks):
            held.update({x: n for x in m if WRAPPER_NAMES.search(x) and not _is_wrapper(x, wrappers)})
        if not held or 2 * max(held.values()) <= sum(own):
            break
        wrappers.add(max(held, key=held.__getitem__))
    return wrappers


def text_blocks(page: str | None) -> list[Block]:
    """Cut a page into its text blocks, in page order.

    Character references are decoded and white space becomes single spaces. Blocks without text are left
    out. Broken or missing end tags only end the elements that are open.
    """
    marks: list[list[str]] = []
    in_article: list[bool] = []
    blocks: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, list[str], bool]] = []
    links, link_words, position = 0, 0, 0

    def add_text(raw: str) -> None:
        nonlocal link_words
        if raw:
            parts.append(html.unescape(raw))
            if links:
                link_words += len(parts[-1].split())

    def end_block() -> None:
        nonlocal link_words
        text = " ".join("".join(parts).split())
        if text:
            marks.append([mark for x in open_tags for mark in x[1]])
            in_article.append(any(x[0] in MAIN and not x[1] for x in open_tags))
            blocks.append(Block(text, text.count(" ") + 1, link_words, bool(marks[-1]), any(x[2] for x in open_tags)))
        parts.clear()
        link_words = 0

    page = _HIDDEN.sub(lambda x: "" if x[0].startswith("<!--") else " ", page or "")
    for tag in _TAG.finditer(page):
        add_text(page[position : tag.start()])
        position = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            parts.append(" ")
        if name == "a":
            links = 0 if tag[1] else 1
        if not name or name in INLINE:
            continue
        end_block()
        links = 0
        if tag[1]:
            if any(x[0] == name for x in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif name not in VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            names = " ".join(x.strip("\"'") for x in _NAMES.findall(tag[3]))
            inside = any(x[2] for x in open_tags)
            aside = [f"<{name}>"] if name in ASIDE and not (name == "header" and inside) else []
            if names and name not in ("body", "html") and ASIDE_NAMES.search(names):
                in_main = any(x[0] in MAIN for x in open_tags)
                aside += [x for x in names.split() if _marks_surroundings(x, in_main)]
            open_tags.append((name, aside, name in MAIN or bool(names and MAIN_NAMES.search(names))))
    add_text(page[position:])
    end_block()
    if wrappers := _wrappers(blocks, marks, in_article):
        return [b._replace(aside=not all(_is_wrapper(x, wrappers) for x in m)) for b, m in zip(blocks, marks)]
    return blocks


FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "aside", "main")


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of ``FEATURES`` per block: its own words and link density, its neighbours', and whether it stands
    in an element for surroundings or for the article. Outside the page there are no words and no links."""
    own = np.array([(b.words, b.link_words / b.words) for b in blocks], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    places = np.array([(b.aside, b.main) for b in blocks], float).reshape(-1, 2)
    return np.hstack([own, around[:-2], around[2:], places])


def labelled_pages() -> Iterator[str]:
    """Small made-up pages to learn from. Blocks of the word ``text`` are main text, the others are not.

    They cover common layouts: with and without an element for the article, with surroundings that are
    marked by elements, by class names or only by their links, and with such a mark around the whole page.
    """
    say = lambda word, count: " ".join([word] * count)
    link = lambda count: f'<a href="/">{say("menu", count)}</a>'
    layouts = [
        ("<nav>{menu}</nav>", "<article>{body}</article>", "<footer>{menu}{side}</footer>"),
        ("<div class='menu'>{menu}</div><div class='ad'>{side}</div>", "<main>{body}</main>", "<div class='comments'>{side}</div>"),
        ("<header>{side}{menu}</header>", "<div id='content'>{body}</div>", "<aside>{side}</aside><form>{side}</form>"),
        ("<div>{menu}</div>", "<div>{body}</div>", "<div>{menu}</div>"),
        ("<div class='cookie-notice'>{side}</div>", "<article>{body}<div class='share'>{side}</div></article>", "<div class='related'>{menu}</div>"),
        ("<form><div class='no-sidebar'><nav>{menu}</nav>", "<article>{body}</article>", "<div class='sidebar'>{side}</div></div></form>"),
    ]
    for before, middle, after in layouts:
        for size in (1, 4, 12, 40, 120):
            body = f"<h1>{say('text', 1 + size // 8)}</h1><p>{say('text', size)}</p><p>{say('text', 2 * size)}</p>"
            if "<div>" in middle:  # nothing but its length tells the article from its surroundings
                body = f"<p>{say('text', 20 + size)}</p><p>{say('text', 30 + size)}</p>"
            side = f"<p>{say('side', size)}</p>"
            menu = "<ul>" + f"<li>{link(1 + size % 3)}</li>" * 4 + "</ul>"
            yield "<html><body>" + (before + middle + after).format(menu=menu, side=side, body=body) + "</body></html>"


class Node(NamedTuple):
    """A decision, or a leaf if ``feature`` is -1."""

    feature: int
    threshold: float
    low: int
    high: int
    keep: bool


def learn_tree(spark: SparkSession) -> list[Node]:
    """Train the decision tree on ``labelled_pages``; node 0 is the root."""
    rows = [(*map(float, x), float(block.text.startswith("text")))
            for page in labelled_pages() for blocks in [text_blocks(page)] for block, x in zip(blocks, block_features(blocks))]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in (*FEATURES, "label"))).coalesce(1)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=2, seed=1).fit(vectors)
    nodes: list[Node] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append(Node(-1, 0.0, 0, 0, node.prediction() > 0.5))
        if node.subtreeDepth():
            low, high = add(node.leftChild()), add(node.rightChild())
            nodes[at] = Node(node.split().featureIndex(), node.split().threshold(), low, high, False)
        return at

    add(model._java_obj.rootNode())
    return nodes


def keep_blocks(nodes: list[Node], features: np.ndarray) -> np.ndarray:
    """Follow the tree for all rows at once."""
    at = np.zeros(len(features), int)
    feature, threshold, low, high, keep = (np.array(x) for x in zip(*nodes))
    while (inner := feature[at] >= 0).any():
        rows = np.flatnonzero(inner)
        node = at[rows]
        at[rows] = np.where(features[rows, feature[node]] <= threshold[node], low[node], high[node])
    return keep[at]


def main_text(page: str | None, nodes: list[Node]) -> str:
    """The blocks of a page that the tree keeps, joined by empty lines."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return "\n\n".join(b.text for b, keep in zip(blocks, keep_blocks(nodes, block_features(blocks))) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of each page.

    Args:
        pages: ``page_id``, ``url`` and ``html``; other columns are ignored.

    Returns:
        One row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``. A null, blank or text-free page has
        an empty text.
    """
    nodes = learn_tree(pages.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "html"):
                texts = [main_text(x, nodes) for x in run.column("html").to_pylist()]
                yield pa.record_batch([run.column("page_id"), run.column("url"), pa.array(texts, pa.string()),
                                       pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        work, "page_id long, url string, text string, n_chars long")
