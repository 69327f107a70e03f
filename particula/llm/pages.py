"""Main-text extraction from web pages with a tree-structured graphical model.

Every block element of a page is a node that is main text or not. A node has a weight for what it
looks like (tag, words in its class and id, share of text in links), and each parent and child
have a weight for their pair of states. Sum-product messages go up the tree and back down and
give each node the exact probability of being main text. The weights are learned from labelled
pages by gradient ascent on their likelihood, with expectations from the same messages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from particula.llm.page_samples import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|svg|iframe|object|canvas|audio|video|textarea"
PLAIN_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Opening one of these closes an open one of the listed elements, up to the nearest barrier.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BARRIERS = frozenset("ul ol menu dl table select".split())
#: Words in class and id that tell parts of a page apart.
HINTS = {
    "main": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination toolbar",
    "edge": "bottom copyright foot footer head header logo masthead top",
    "side": "aside related sidebar sidebars widget widgets recommended",
    "advert": "ad ads advert advertisement adverts banner promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe subscription",
    "comment": "comment comments discussion disqus reply replies respond",
    "share": "share sharing social",
}
HINT_OF = {word: kind for kind, words in HINTS.items() for word in words.split()}
TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "p", "li", "heading", "table", "button", "other")
FEATURES = {name: k for k, name in enumerate(("always", *(f"tag {t}" for t in TAGS), *(f"hint {h}" for h in HINTS), "mostly links"))}

#: Between a tag's name and its end. A `<` outside quotes starts anew, so a tag that never ends costs no long search.
INNER = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){INNER}(?<=/)>"
    rf"|<(?P<hidden>{HIDDEN})(?=[\s/>]){INNER}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/<>\"']*)(?P<attributes>{INNER})>|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 500
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|data-main)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Tree:
    """A page's block elements in page order, and its text by element."""

    parents: list[int] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)


@lru_cache(maxsize=10_000)
def _element(tag: str, attributes: str) -> tuple[tuple[int, ...], int]:
    kind = "heading" if tag in PLAIN_LEAVES - {"p"} else tag if tag in TAGS else "other"
    found, mark = {FEATURES["always"], FEATURES[f"tag {kind}"]}, -1
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() == "data-main":
            mark = {"0": 0, "1": 1}.get(value.strip("\"'"), -1)
            continue
        found |= {FEATURES[f"hint {HINT_OF[w.lower()]}"] for w in WORD.findall(value) if w.lower() in HINT_OF}
    return tuple(sorted(found)), mark


def parse_page(html: str) -> Tree:
    """Read a page into its tree of block elements. Never fails, however broken the markup is."""
    tree, open_ = Tree([-1], [[0]], [-1]), [(0, "")]
    opened: Counter[str] = Counter()
    linked, chars = [0], [0]
    text: list[str] = []
    at, in_link = 0, False

    def flush() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                tree.texts.append((open_[-1][0], words))

    def close(depth: int) -> None:
        opened.subtract(tag for _, tag in open_[depth:])
        del open_[depth:]

    def add(piece: str) -> None:
        if piece:
            text.append(piece)
            chars[open_[-1][0]] += len(piece)
            linked[open_[-1][0]] += len(piece) * in_link

    for token in TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                in_link = not token["close"]
            continue
        flush()
        in_link = False
        if token["close"]:
            if opened[tag]:
                close(next(k for k in range(len(open_) - 1, 0, -1) if open_[k][1] == tag))
            continue
        if open_[-1][1] in PLAIN_LEAVES:
            close(len(open_) - 1)
        for k in range(len(open_) - 1, 0, -1) if any(opened[t] for t in CLOSES.get(tag, ())) else ():
            if open_[k][1] in BARRIERS:
                break
            if open_[k][1] in CLOSES[tag]:
                close(k)
                break
        features, mark = _element(tag, token["attributes"])
        parent = open_[-1][0]
        tree.parents.append(parent)
        tree.features.append(list(features))
        tree.marks.append(tree.marks[parent] if mark < 0 else mark)
        linked.append(0)
        chars.append(0)
        if tag != "hr" and len(open_) < DEEPEST:
            open_.append((len(tree.parents) - 1, tag))
            opened[tag] += 1
    add(html[at:])
    flush()
    for k in range(len(chars) - 1, 0, -1):
        chars[tree.parents[k]] += chars[k]
        linked[tree.parents[k]] += linked[k]
    for k, features in enumerate(tree.features):
        if 2 * linked[k] > chars[k]:
            features.append(FEATURES["mostly links"])
    return tree


@dataclass
class Forest:
    """Several trees as arrays, with nodes grouped by depth."""

    parents: np.ndarray
    flat: np.ndarray
    owners: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, trees: list[Tree]) -> Forest:
        starts = np.cumsum([0, *(len(t.parents) for t in trees)])
        parents = np.array([p + s if p >= 0 else -1 for t, s in zip(trees, starts, strict=False) for p in t.parents], np.int64)
        features = [f for t in trees for f in t.features]
        depths = np.zeros(len(parents), np.int64)
        for k, p in enumerate(parents.tolist()):
            depths[k] = depths[p] + 1 if p >= 0 else 0
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max(initial=0) + 1)))
        owners = np.repeat(np.arange(len(features)), [len(f) for f in features])
        return cls(parents, np.array([x for f in features for x in f], np.int64), owners, levels)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis=axis, keepdims=True))).squeeze(axis)


def marginals(forest: Forest, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over all trees: each node's chance of being main text, and each edge's pair chances."""
    n = len(forest.parents)
    belief = np.zeros((n, 2))
    belief[:, 1] = np.bincount(forest.owners, weights[forest.flat], n)
    up = np.zeros((n, 2))
    for level in reversed(forest.levels[1:]):
        up[level] = _log_sum(pairs[None] + belief[level][:, None, :], 2)
        np.add.at(belief, forest.parents[level], up[level])
    edges = np.zeros((n, 2, 2))
    for level in forest.levels[1:]:
        above = belief[forest.parents[level]] - up[level]
        joint = above[:, :, None] + pairs[None] + belief[level][:, None, :]
        belief[level] += _log_sum(above[:, :, None] + pairs[None], 1)
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        edges[level] = joint / joint.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), edges


def fit_content_model(pages: list[str], *, steps: int = 400, rate: float = 0.3, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Learn node and pair weights from pages whose elements carry `data-main` marks.

    A mark is 1 for main text and 0 for other text; other values are no marks. Elements without a
    mark of their own or inherited count as not main text.
    """
    trees = [parse_page(page) for page in pages]
    forest = Forest.of(trees)
    truth = np.array([max(m, 0) for t in trees for m in t.marks])
    child = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parents[child]], truth[child]), 1)
    weights, pairs = np.zeros(len(FEATURES)), np.zeros((2, 2))
    scale = np.maximum(np.bincount(forest.flat, minlength=len(FEATURES)), 20)
    for _ in range(steps):
        main, edges = marginals(forest, weights, pairs)
        missing = np.bincount(forest.flat, (truth - main)[forest.owners], len(FEATURES))
        weights += rate * (missing / scale * 4 - ridge * weights)
        pairs += rate * ((seen - edges.sum(axis=0)) / len(child) * 4 - ridge * pairs)
    return weights, pairs


def main_text(html: str | Column, model: tuple[np.ndarray, np.ndarray] | None = None) -> Column:
    """The main text of each whole page: its blocks in page order, joined by empty lines.

    White space within a block becomes one space, and character references are decoded. A page
    that is null, empty, or without main text gives an empty string. Without a `model`, one is
    trained on the labelled pages that come with the library.
    """
    weights, pairs = model or fit_content_model(labelled_pages())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts: list[str] = []
        for begin in range(0, len(pages), 256):
            trees = [parse_page(page or "") for page in pages.slice(begin, 256).to_pylist()]
            main = marginals(Forest.of(trees), weights, pairs)[0] > 0.5
            start = 0
            for tree in trees:
                texts.append("\n\n".join(words for k, words in tree.texts if main[start + k]))
                start += len(tree.parents)
        return pa.array(texts, pa.string())

    return extract(html)
