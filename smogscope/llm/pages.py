"""Main text of web pages by a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks, the stretches of text between
two block-level tags. The field labels each block as article or not, from its
ancestors' tags and class names, from its text and from its neighbours' labels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.llm.page_examples import MAIN, labelled_pages

TRAINING_PAGES = 400
TRAINING_ROUNDS = 8
# Elements that never hold others.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on with the text around them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time "
    "tt u var wbr br".split()
)
# Elements whose content is no text of the page.
SILENT = frozenset(("script", "style", "template", "noscript"))
# An element that ends when one of the same set opens beside it.
SIBLINGS = [frozenset(("p",)), frozenset(("li",)), frozenset(("dt", "dd")), frozenset(("tr",)), frozenset(("td", "th")), frozenset(("option",))]
# Where such an element can't reach beyond.
FENCES = frozenset("ul ol dl table article section div main aside nav header footer form body blockquote".split())
_NAMES = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    features: frozenset[str]


class _Open(NamedTuple):
    """An open element: its features, the nearest element that is not inline,
    and the place of the nearest fence, both counting itself."""

    tag: str
    names: frozenset[str]
    parent: str
    fence: int


class _Blocks(HTMLParser):
    """Collects the blocks of a page. What is asked of all open elements is
    kept up to date as they open and close, so deep nesting costs no more."""

    def __init__(self, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._known = known
        self._open: list[_Open] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._names: Counter[str] = Counter()
        self._silent = 0
        self._texts: list[str] = []
        self._linked = 0

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            # No section that HTML knows: skipped like a comment.
            return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            self._close_sibling(tag)
        elif tag == "br":
            self._texts.append(" ")
        if tag not in VOID:
            names = {f"tag:{tag}"}
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    names.update(f"name:{word}" for word in _NAMES.findall(value.lower()))
            if self._known is not None:
                names = {n for n in names if n in self._known}
            place = len(self._open)
            parent, fence = (self._open[-1].parent, self._open[-1].fence) if self._open else ("", -1)
            self._open.append(_Open(tag, frozenset(names), parent if tag in INLINE else tag, place if tag in FENCES else fence))
            self._places[tag].append(place)
            self._names.update(names)
            self._silent += tag in SILENT

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _close_from(self, place):
        while len(self._open) > place:
            closed = self._open.pop()
            self._places[closed.tag].pop()
            self._silent -= closed.tag in SILENT
            for name in closed.names:
                self._names[name] -= 1
                if not self._names[name]:
                    del self._names[name]

    def _close_sibling(self, tag):
        for alike in SIBLINGS:
            if tag in alike or (alike == SIBLINGS[0] and tag not in INLINE):
                place = max((self._places[t][-1] for t in alike if self._places[t]), default=-1)
                if self._open and place > self._open[-1].fence:
                    self._close_from(place)
                    return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if self._places[tag]:
            self._close_from(self._places[tag][-1])

    def handle_data(self, data):
        if not self._silent:
            self._texts.append(data)
            if self._places["a"]:
                self._linked += len(data)

    def end_block(self):
        text = " ".join("".join(self._texts).split())
        if text:
            parent = self._open[-1].parent if self._open else ""
            shape = {
                "always", f"in:{parent}", f"length:{len(text).bit_length()}", f"linked:{round(3 * self._linked / len(text))}",
                f"stops:{text[-1] in '.!?'}",
            }
            self.blocks.append(Block(text, frozenset(self._names) | shape))
        self._texts, self._linked = [], 0


def leaf_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """Texts between block-level tags in page order, with their features; of
    the ancestors' features only those in ``known``, if given."""
    parser = _Blocks(known)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class Extractor(NamedTuple):
    """Weights of each feature for (other, article), and of each label after each."""

    features: dict[str, np.ndarray]
    follow: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.features.get(f, none) for f in b.features), none) for b in blocks])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_extractor(pages: int = TRAINING_PAGES, rounds: int = TRAINING_ROUNDS, rate: float = 0.15) -> Extractor:
    """Maximise the likelihood of the labels of example pages, page by page."""
    examples = []
    for page in labelled_pages(pages):
        blocks = leaf_blocks(page)
        examples.append((blocks, np.array([int(MAIN in b.text.lower()) for b in blocks])))
    model = Extractor({f: np.zeros(2) for blocks, _ in examples for b in blocks for f in b.features}, np.zeros((2, 2)))
    for turn in range(rounds):
        step = rate / (1 + turn / 2)
        for blocks, labels in examples:
            score, n = model.scores(blocks), len(blocks)
            forward, backward = score.copy(), np.zeros((n, 2))
            for i in range(1, n):
                forward[i] += _log_sum(forward[i - 1][:, None] + model.follow, 0)
            for i in range(n - 2, -1, -1):
                backward[i] = _log_sum(model.follow + score[i + 1] + backward[i + 1], 1)
            total = _log_sum(forward[-1], 0)
            gap = np.eye(2)[labels] - np.exp(forward + backward - total)
            for i in range(1, n):
                pair = np.exp(forward[i - 1][:, None] + model.follow + score[i] + backward[i] - total)
                pair[labels[i - 1], labels[i]] -= 1
                model.follow[:] -= step / n * pair
            for block, change in zip(blocks, gap):
                for f in block.features:
                    model.features[f] += step * change
    return model


def main_blocks(blocks: list[Block], model: Extractor) -> list[str]:
    """Texts of the blocks labelled as article in the likeliest labelling."""
    if not blocks:
        return []
    scores = model.scores(blocks)
    best, came = scores[0], []
    for score in scores[1:]:
        paths = best[:, None] + model.follow
        came.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + score
    label = int(best.argmax())
    labels = [label]
    for back in reversed(came):
        label = int(back[label])
        labels.append(label)
    return [b.text for b, is_main in zip(blocks, reversed(labels)) if is_main]


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """(page_id, url, text) of every page; the text is empty if the page has
    no article. Null html is empty, and broken markup is read as far as it goes."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(main_blocks(leaf_blocks(html.as_py() or "", model.features), model)) for html in batch.column("html")]
            yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id BIGINT, url STRING, text STRING")
