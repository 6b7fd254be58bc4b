"""The main text of web pages, found by a tree-structured graphical model over their elements.

Every block element of a page is a node that is either content or not. Its
tag, names and text speak for one or the other (unary potentials), and so does
its parent's state (edge potentials). Passing messages from the leaves to the
root and back gives each node's exact probability of being content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import saved

# HTML's elements whose text is never shown as prose; their contents are skipped.
SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button", "title", "noframes", "math", "canvas", "audio", "video"}
# Those that hold no markup: only their own end tag counts in them, as scripts may compare with "<".
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I) for tag in ("script", "style", "noscript", "iframe", "textarea", "title", "noframes")}
# Elements that stand within a line; all others begin and end blocks.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr acronym".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element of these ends an open one of the same set.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
NOT_IN_P = INLINE | {"br"}

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPLIT = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")
MARK = "data-main-text"


@dataclass
class Page:
    """Block elements in page order; blocks of text each belong to one of them."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["page"])
    names: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=lambda: [0])


def parse(source: str | None) -> Page:
    """A page's block elements and texts. Unclosed and misplaced tags are repaired as browsers commonly do."""
    page = Page()
    stack, text, links = [0], [], 0
    open_tags: Counter[str] = Counter()
    skip = ""

    def end_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                page.blocks.append((stack[-1], words))
            text.clear()

    source, at = source or "", 0
    while found := MARKUP.match(source, at):
        at = found.end()
        tag = found.group(2)
        if tag is None:
            piece = found.group()
            if not skip and not piece.startswith(("<!", "<?")):
                text.append(piece)
                if links:
                    page.linked[stack[-1]] += len(piece)
            continue
        tag, closing = tag.lower(), bool(found.group(1))
        if tag in RAW and not closing and not found.group(3).endswith("/"):
            at = RAW[tag].search(source, at).end()
            continue
        if tag == "head":  # what it may hold is skipped anyway, and its end tag is optional
            continue
        if skip:
            if closing and tag == skip:
                skip = ""
            continue
        if tag in SKIPPED:
            if not closing and not found.group(3).endswith("/"):
                skip = tag
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            text.append(" ")
        if tag in NOT_IN_P:
            continue
        end_block()
        if closing:
            while open_tags[tag]:
                ended = page.tags[stack.pop()]
                open_tags[ended] -= 1
                if ended == tag:
                    break
            continue
        open_tag = page.tags[stack[-1]]
        if open_tag == "p" or any(tag in s and open_tag in s for s in SIBLINGS):
            open_tags[page.tags[stack.pop()]] -= 1
        if tag in VOID:
            continue
        links = 0
        page.parent.append(stack[-1])
        page.tags.append(tag)
        page.names.append(found.group(3))
        page.linked.append(0)
        stack.append(len(page.tags) - 1)
        open_tags[tag] += 1
    end_block()
    return page


def features(page: Page) -> list[tuple[str, ...]]:
    """What each element says about itself: its tag, the words of its class, id and role, and the kind of its own text."""
    size = [0] * len(page.tags)
    for node, words in page.blocks:
        size[node] += len(words)
    out = []
    for tag, attributes, n, linked in zip(page.tags, page.names, size, page.linked):
        own = [f"<{tag}>", f"length {min(n.bit_length(), 9)}"]
        if n:
            own.append(f"links {min(3, 4 * linked // n)}")
        if "=" in attributes:
            for found in NAMES.finditer(attributes):
                own += {f"name {w.lower()}" for w in SPLIT.split(found.group(found.lastindex)) if w}
        out.append(tuple(own))
    return out


@dataclass
class Forest:
    """The elements of many pages as one set of trees."""

    parent: np.ndarray
    levels: list[np.ndarray]
    node: np.ndarray
    feature: np.ndarray


def forest(pages: list[Page], index: dict[str, int], grow: bool = False) -> Forest:
    parent, depth, node, feature = [], [], [], []
    for page in pages:
        first = len(parent)
        for own, up in zip(features(page), page.parent):
            for name in own:
                at = index.setdefault(name, len(index)) if grow else index.get(name)
                if at is not None:
                    node.append(len(parent))
                    feature.append(at)
            parent.append(first + up if up >= 0 else -1)
            depth.append(depth[first + up] + 1 if up >= 0 else 0)
    depth = np.array(depth, dtype=np.int64)
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.searchsorted(depth[by_depth], np.arange(1, depth.max(initial=0) + 1)))
    return Forest(np.array(parent, dtype=np.int64), levels, np.array(node, dtype=np.int64), np.array(feature, dtype=np.int64))


@dataclass
class TextModel:
    index: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray  # log potential by the state of the parent and of the child

    def marginals(self, trees: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Sum-product: each node's probability of both states, and each edge's of all four."""
        unary = np.zeros((len(trees.parent), 2))
        unary[:, 1] = np.bincount(trees.node, self.weights[trees.feature], len(unary))
        belief, sent = unary.copy(), np.zeros_like(unary)
        for level in reversed(trees.levels[1:]):  # upwards
            sent[level] = np.logaddexp(self.edges[:, 0] + belief[level, :1], self.edges[:, 1] + belief[level, 1:])
            np.add.at(belief, trees.parent[level], sent[level])
        pairs = np.zeros((len(unary), 2, 2))
        for level in trees.levels[1:]:  # downwards
            others = belief[trees.parent[level]] - sent[level]
            joint = others[:, :, None] + self.edges + belief[level][:, None, :]
            joint -= joint.max(axis=(1, 2), keepdims=True)
            pairs[level] = np.exp(joint) / np.exp(joint).sum(axis=(1, 2), keepdims=True)
            belief[level] += np.logaddexp(others[:, :1] + self.edges[0], others[:, 1:] + self.edges[1])
        belief -= np.logaddexp(belief[:, :1], belief[:, 1:])
        return np.exp(belief), pairs


def train(pages: list[str], steps: int = 150, rate: float = 0.1, prior: float = 1e-3) -> TextModel:
    """Fit the potentials to pages whose main text is marked with the attribute ``data-main-text="yes"`` or ``"no"``.

    An element without the attribute is labelled like its parent, and all
    elements around main text count as content themselves. The gradient is the
    difference between the labels and the model's own marginals.
    """
    parsed = [parse(p) for p in pages]
    labels = []
    for page in parsed:
        own: list[int] = []
        for up, attributes in zip(page.parent, page.names):
            own.append(int(f'{MARK}="yes"' in attributes) if MARK in attributes else own[up] if up >= 0 else 0)
        for i in range(len(own) - 1, 0, -1):
            own[page.parent[i]] |= own[i]
        labels += own
    index: dict[str, int] = {}
    trees = forest(parsed, index, grow=True)
    truth = np.array(labels, dtype=np.int64)
    model = TextModel(index, np.zeros(len(index)), np.zeros((2, 2)))
    children = np.flatnonzero(trees.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[trees.parent[children]], truth[children]), 1)
    scale = np.sqrt(np.bincount(trees.feature, minlength=len(index)) + 1.0)
    for _ in range(steps):
        states, pairs = model.marginals(trees)
        wrong = truth - states[:, 1]
        model.weights += rate * (np.bincount(trees.feature, wrong[trees.node], len(index)) / scale - prior * model.weights)
        model.edges += rate * (seen - pairs[children].sum(axis=0)) / np.sqrt(len(children) + 1)
    return model


# Names that sites commonly give to page regions, for the layouts of training pages.
MAIN = "article content main post entry story body text"
ASIDE = "nav menu navbar header masthead breadcrumb footer sidebar widget related cookie notice banner alert consent ad ads advert sponsor promo newsletter form subscribe login search comments comment reply discussion share social copyright"
ASIDE_TAGS = "nav header footer aside form section div ul"


def marked_pages(texts: list[str], seed: int = 0) -> list[str]:
    """Labelled training pages: the given texts set in layouts with common tags and region names.

    Main text stands among regions of other text, which may also lie within
    the article, as comments and adverts often do.
    """
    random = np.random.default_rng(seed)
    pick = lambda words: words[random.integers(len(words))]
    sentences = [s for t in texts for s in t.split(". ") if s.strip()] or ["text"]

    def region() -> str:
        tag, name = pick(ASIDE_TAGS.split()), pick(ASIDE.split())
        named = f' class="{name}"' if tag in ("div", "section", "ul") or random.random() < 0.5 else ""
        inner = pick(["li", "p", "div", "p"]) if tag != "ul" else "li"
        link = random.random() < 0.4
        body = "".join(f"<{inner}>" + (f'<a href="/">{words}</a>' if link else words) + f"</{inner}>" for words in (html.escape(pick(sentences)) for _ in range(random.integers(1, 6))))
        if random.random() < 0.3:
            body = html.escape(pick(sentences))
        return f'<{tag}{named} {MARK}="no">{body}</{tag}>'

    pages = []
    for text in texts:
        tag = pick(["article", "article", "main", "div", "section"])
        named = f' class="{pick(MAIN.split())}"' if tag in ("div", "section") or random.random() < 0.3 else ""
        blocks = [f"<h1>{html.escape(text[:60])}</h1>"]
        for line in text.split("\n"):
            inner = pick(["p"] * 8 + ["h2", "blockquote", "li", "pre"])
            blocks.append(f"<{inner}>{html.escape(line)}</{inner}>")
            if random.random() < 0.05:
                blocks.append(region())
        if random.random() < 0.3:
            blocks.append(region())
        if random.random() < 0.5:  # content has inner sections, too
            cut, inner = random.integers(1, len(blocks) + 1), pick(["section", "div", "ul"])
            blocks[cut:] = [f"<{inner}>{''.join(blocks[cut:])}</{inner}>"]
        around = [region() for _ in range(random.integers(1, 4))], [region() for _ in range(random.integers(1, 4))]
        page = f'{"".join(around[0])}<{tag}{named} {MARK}="yes">{"".join(blocks)}</{tag}>{"".join(around[1])}'
        pages.append(f"<html><body>{f'<div>{page}</div>' if random.random() < 0.4 else page}</body></html>")
    return pages


def main_texts(sources: list[str | None], model: TextModel) -> list[str]:
    """The texts of all elements that are more likely content than not, in page order."""
    pages = [parse(s) for s in sources]
    if not pages:
        return []
    states, _ = model.marginals(forest(pages, model.index))
    out, first = [], 0
    for page in pages:
        out.append(" ".join(words for node, words in page.blocks if states[first + node, 1] > 0.5))
        first += len(page.tags)
    return out


def sample_texts(docs: DataFrame, text_col: str = "text", most_rows: int = 400) -> list[str]:
    """At most ``most_rows`` non-empty texts to make training pages from, those with the smallest hash."""
    rows = docs.select(F.col(text_col).alias("text")).where(F.length("text").between(200, 20000))
    # Written, so that tasks merge their candidates among themselves and not on the driver.
    return [r.text for r in saved(rows.orderBy(F.xxhash64("text"), "text").limit(most_rows), "sample-texts").collect()]


def extract(pages: DataFrame, model: TextModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    White space inside a block becomes one space, and blocks are joined by
    one. A null or blank page, and one without main text, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)  # a few thousand weights

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = main_texts(part.column("html").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).mapInArrow(texts, "page_id long, url string, text string, n_chars long")
