"""Extract the main text of web pages.

A page is cut into leaf blocks, the smallest pieces of text between block-level
tags, such as one paragraph or one menu item.  A linear-chain conditional random
field labels all blocks of a page together: each block's features speak for or
against main text, and neighbouring blocks tend to share a label.  Features are
the tags and the class, id and role names around a block, and its length, links
and punctuation, not its words, so a model serves any language.

The model is fitted on pages in which somebody marked the main text, and the
labels of a page are decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.text_arrays import text_slices

# Elements with this attribute hold main text in labelled pages; the value "no"
# takes an element inside them out again.
MARK = "data-main"
# Labelled pages that a model is fitted on at most, and blocks of such a page.
MAX_PAGES = 2000
MAX_BLOCKS = 1000

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
SKIPPED_TAGS = frozenset("button iframe noembed noframes noscript object script select style svg template textarea title".split())
# A start tag ends these elements if one is open, up to the elements after the bar.
ENDED_BY = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"),
}
ENDED_BY = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDED_BY.items()}
PARAGRAPH = frozenset(["p"]), BLOCK_TAGS - {"p"}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*>|<[a-zA-Z!?/][^<>]*\Z""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARKED = re.compile(rf"""\b{MARK}(?:\s*=\s*["']?(\w*))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"""\bhidden\b|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


class Block(NamedTuple):
    text: str
    linked: int  # characters of the text that are links
    around: frozenset[str]  # features of the elements that hold the block
    main: bool  # marked as main text


class Element(NamedTuple):
    tag: str
    around: frozenset[str]
    main: bool


@lru_cache(4096)
def _names(tag: str, attributes: str) -> frozenset[str]:
    found = {f"<{tag}>"}
    for match in NAMES.finditer(attributes):
        found.update(part.lower() for part in NAME_PART.findall("".join(filter(None, match.groups()))))
    if HIDDEN.search(attributes):
        found.add("hidden")
    return frozenset(found)


class _Page:
    """The open elements and the blocks found so far."""

    def __init__(self) -> None:
        self.open = [Element("", frozenset(), False)]
        self.count: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self._begin()

    def _begin(self) -> None:
        self.parts: list[str] = []
        self.linked, self.holder = 0, None

    def add(self, text: str) -> None:
        if "&" in text:
            text = unescape(text)
        self.parts.append(text)
        if self.holder is None and not text.isspace():
            self.holder = self.open[-1]
        if self.count["a"]:
            self.linked += len(text)

    def end_block(self) -> None:
        if self.holder is not None:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.holder.around, self.holder.main))
        self._begin()

    def _leave(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.count[element.tag] -= 1
        del self.open[depth:]

    def _end(self, ended: frozenset[str], within: frozenset[str]) -> None:
        """Leave the innermost open element of ``ended`` unless one of ``within`` is nearer."""
        if any(self.count[tag] for tag in ended):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ended:
                    return self._leave(depth)
                if self.open[depth].tag in within:
                    return None

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._end(*PARAGRAPH)
            if tag in ENDED_BY:
                self._end(*ENDED_BY[tag])
        elif tag == "br":
            self.parts.append("\n")
        if tag in EMPTY_TAGS:
            return
        holder = self.open[-1]
        names = _names(tag, attributes)
        if "in article" in holder.around:
            names = frozenset(f"article {name}" for name in names)
        elif tag in ("article", "main"):
            names |= {"in article"}
        main = holder.main
        if MARK in attributes and (mark := MARKED.search(attributes)):
            main = mark[1] != "no"
        self.open.append(Element(tag, holder.around if names <= holder.around else holder.around | names, main))
        self.count[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._end(frozenset([tag]), frozenset() if tag in BLOCK_TAGS else BLOCK_TAGS)


def leaf_blocks(html: str) -> list[Block]:
    """The page's blocks, in order.  Pages may be cut off or badly nested."""
    page, at = _Page(), 0
    while match := TAG.search(html, at):
        if match.start() > at:
            page.add(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            page.end(tag)
        elif tag in SKIPPED_TAGS:
            if not match[3].endswith("/"):
                closing = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
                at = closing.end() if closing else len(html)
        else:
            page.start(tag, match[3])
    if at < len(html):
        page.add(html[at:])
    page.end_block()
    return page.blocks


def _shape(block: Block) -> list[str]:
    """Features of a block's text."""
    text = block.text
    share = min(block.linked / len(text), 1)
    links = "all" if share > 0.8 else "many" if share > 0.3 else "some" if share else "no"
    return [
        f"{links} links", f"length {min(len(text).bit_length(), 10)}",
        "sentence" if text[-1] in ".!?…。！？:\"”»" else "no sentence",
        f"commas {min(text.count(','), 3)}",
    ]


def block_features(blocks: list[Block]) -> Iterator[list[str]]:
    """Each block's features; those of its neighbours' texts count as well."""
    before, shape = ["first"], _shape(blocks[0]) if blocks else []
    for i, block in enumerate(blocks):
        after = _shape(blocks[i + 1]) if i + 1 < len(blocks) else ["last"]
        near = [f"before: {f}" for f in before[:2]] + [f"after: {f}" for f in after[:2]]
        yield ["any", f"{shape[0]}, {shape[1]}", *shape, *near, *block.around]
        before, shape = shape, after


class Chain(NamedTuple):
    """A conditional random field with the labels 0 (other) and 1 (main)."""

    weights: dict[str, float]  # for label 1; label 0 scores 0
    steps: np.ndarray  # score of label j after label i

    def decode(self, features: Iterable[list[str]]) -> list[bool]:
        """The most probable labels of a page's blocks, by Viterbi's algorithm."""
        (oo, om), (mo, mm) = self.steps.tolist()
        known, came = self.weights.get, []
        other = main = 0.0
        for found in features:
            came.append((main + mo > other + oo, main + mm > other + om))
            if len(came) > 1:
                other, main = max(main + mo, other + oo), max(main + mm, other + om)
            main += sum(known(f, 0.0) for f in found)
        labels = [main > other]
        for from_main in reversed(came[1:]):
            labels.append(from_main[labels[-1]])
        return labels[::-1] if came else []


def log_likelihood(scores: np.ndarray, real: np.ndarray, labels: np.ndarray, steps: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of pages' labels, and its slopes by score and by step.

    The arrays have a row per page and a column per block; ``real`` tells blocks
    from the filling behind shorter pages' last ones.
    """
    pages, length = scores.shape
    emitted = np.stack([np.zeros_like(scores), scores], 2)
    ahead, back = np.zeros((length, pages, 2)), np.zeros((length, pages, 2))
    ahead[0] = emitted[:, 0]
    for t in range(1, length):
        new = np.logaddexp(ahead[t - 1][:, :1] + steps[0], ahead[t - 1][:, 1:] + steps[1]) + emitted[:, t]
        ahead[t] = np.where(real[:, t, None], new, ahead[t - 1])
    for t in range(length - 2, -1, -1):
        on = emitted[:, t + 1] + back[t + 1]
        new = np.logaddexp(steps[:, 0] + on[:, :1], steps[:, 1] + on[:, 1:])
        back[t] = np.where(real[:, t + 1, None], new, 0)
    total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
    chance = np.exp(ahead[:, :, 1] + back[:, :, 1] - total).T
    follows = real[:, 1:]
    pairs = ahead[:-1, :, :, None] + steps + (emitted[:, 1:].transpose(1, 0, 2) + back[1:])[:, :, None, :] - total[:, None, None]
    expected = (np.exp(pairs) * follows.T[:, :, None, None]).sum((0, 1))
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:, :-1][follows], labels[:, 1:][follows]), 1)
    value = (scores * labels)[real].sum() + (steps * seen).sum() - total.sum()
    return float(value), np.where(real, labels - chance, 0), seen - expected


def fit_chain(pages: list[tuple[list[list[str]], list[int]]], rounds: int = 150, penalty: float = 0.02) -> Chain:
    """Fit a chain on pages, each the features and the labels of its blocks.

    Without any pages all weights are zero, and nothing is taken for main text.
    """
    pages = sorted((p for p in pages if p[1]), key=repr)
    if not pages:
        return Chain({}, np.zeros((2, 2)))
    names = {f: i for i, f in enumerate(sorted({f for features, _ in pages for found in features for f in found}))}
    length = max(len(labels) for _, labels in pages)
    real, labels = np.zeros((len(pages), length), bool), np.zeros((len(pages), length), np.int64)
    cell, feature = [], []
    for i, (features, truth) in enumerate(pages):
        real[i, : len(truth)], labels[i, : len(truth)] = True, truth
        for j, found in enumerate(features):
            cell += [i * length + j] * len(found)
            feature += [names[f] for f in found]
    cell, feature = np.array(cell), np.array(feature)
    values, size = np.zeros(len(names) + 4), real.sum()
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        scores = np.bincount(cell, values[feature], real.size).reshape(real.shape)
        _, by_score, by_step = log_likelihood(scores, real, labels, values[-4:].reshape(2, 2))
        slope = np.concatenate([np.bincount(feature, by_score.ravel()[cell], len(names)), by_step.ravel()]) / size - penalty / len(pages) * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Chain(dict(zip(names, values.tolist())), values[-4:].reshape(2, 2))


def fit_extractor(labelled: DataFrame) -> Chain:
    """Fit a model on at most ``MAX_PAGES`` labelled pages (html) whose main text
    stands in elements with the attribute ``data-main``.  NULL and empty pages, and
    those of more than ``MAX_BLOCKS`` blocks, are not learnt from."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [b for b in map(leaf_blocks, batch.column(0).to_pylist()) if len(b) <= MAX_BLOCKS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(block_features(b)) for b in pages], pa.list_(pa.list_(pa.string()))),
                 pa.array([[int(x.main) for x in b] for b in pages], pa.list_(pa.int64()))],
                ["features", "labels"],
            )

    chosen = labelled.select("html").where("html is not null").orderBy(F.xxhash64("html"), "html").limit(MAX_PAGES)
    rows = chosen.mapInArrow(features, "features array<array<string>>, labels array<long>").collect()
    return fit_chain([(r.features, r.labels) for r in rows])


def main_text(html: str, model: Chain) -> str:
    """The page's main blocks, an empty line between each two."""
    blocks = leaf_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, model.decode(block_features(blocks))) if main)


def extract_text(pages: DataFrame, model: Chain) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    The text is empty where a page is NULL, empty or without main text.  Repeated
    rows are extracted each; an empty table gives no rows; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, _, _ in text_slices(batch.column(2), 16 << 20):
                texts = [main_text(html or "", shared.value) for html in batch.column(2)[low:high].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], batch.column(1)[low:high], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
