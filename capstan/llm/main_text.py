"""Main text of web pages by a conditional random field over the page's text blocks.

A page is read into its leaf blocks: runs of text between block elements, each with the
elements it lies in. A linear-chain model labels the blocks main text or not, from the tags,
classes and ids above a block and from the shape of its text; the likeliest labelling of the
whole page (Viterbi) decides, so a short line between paragraphs stays with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.crf import LinearChainCRF
from capstan.llm.labelled_pages import labelled_pages
from capstan.llm.tables import text_groups

TRAINING_PAGES = 600

#: A comment, a tag with its attributes, or other markup. Quotes matter only where a value begins.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>|</?[a-zA-Z!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")

#: Elements whose content is not text of the page.
RAW = frozenset("script style title textarea iframe noframes noembed xmp".split())
HIDDEN = frozenset("head template select datalist noscript".split())

#: Elements that may stand in the head; any other, or text, ends a head that is still open.
IN_HEAD = frozenset("head base basefont bgsound link meta noscript script style template title".split())

#: Elements of formulas, which are read as part of the sentence around them.
MATH = frozenset(
    "math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)

#: Elements within a block; all others end one.
INLINE = MATH | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that end an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())


@dataclass(slots=True)
class Block:
    """Text with its white space folded, the elements above it, and its characters within links."""

    text: str
    above: str
    linked: int


def _element(tag: str, attributes: str) -> str:
    if "=" not in attributes:
        return tag
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
    return " ".join([tag, *("." + word for word in NAME_WORD.findall(names))])


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order. Markup that is cut off or never closed is tolerated."""
    found: list[Block] = []
    open_elements: list[tuple[str, str]] = []
    parts: list[str] = []
    above, linked, in_link, hidden, position = "", 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            found.append(Block(text, above, linked))
        parts.clear()
        linked = 0

    def settle() -> None:
        """Note what the open elements mean for the text that follows."""
        nonlocal above, hidden
        hidden = sum(name in HIDDEN for name, _ in open_elements)
        above = " ".join(shown for _, shown in open_elements)

    while True:
        mark = MARKUP.search(html, position)
        end = mark.start() if mark else len(html)
        if open_elements and open_elements[-1][0] == "head":
            starts = mark is not None and mark[2] and not mark[1] and mark[2].lower() not in IN_HEAD
            if starts or not html[position:end].isspace() and end > position:
                open_elements.pop()
                settle()
        if end > position and not hidden:
            parts.append(html[position:end])
            linked += (end - position) * in_link
        if not mark:
            break
        position = mark.end()
        if not mark[2]:
            continue
        ends, tag = mark[1], mark[2].lower()
        # In drawings, unlike in the rest of a page, a slash at its end makes a tag an empty element.
        if mark[3].endswith("/") and tag not in EMPTY and (tag == "svg" or any(name == "svg" for name, _ in open_elements)):
            continue
        if tag in RAW and not ends:
            close_tag = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.IGNORECASE).search(html, position)
            position = close_tag.end() if close_tag else len(html)
            continue
        if tag in INLINE:
            in_link = not ends if tag == "a" else in_link
            if tag in ("br", "mtd"):
                parts.append(" ")
            continue
        close()
        if tag == "body":
            open_elements.clear()
        elif ends or (tag in SIBLINGS and open_elements and open_elements[-1][0] == tag):
            for k in range(len(open_elements) - 1, -1, -1):
                if open_elements[k][0] == tag:
                    del open_elements[k:]
                    break
        if not ends and tag not in EMPTY:
            open_elements.append((tag, _element(tag, mark[3])))
        settle()
    close()
    return found


@dataclass(frozen=True)
class TextModel:
    """names: the tags and `.words` of classes and ids that count as signs when above a block."""

    names: dict[str, int]
    labels: LinearChainCRF

    def main_texts(self, pages: list[str]) -> list[str]:
        of_pages = [blocks(page) for page in pages]
        features, lengths = _features(of_pages, self.names)
        chosen = iter(self.labels.decode(features, lengths).tolist()) if len(features) else iter(())
        return ["\n\n".join([block.text for block in of_page if next(chosen)]) for of_page in of_pages]


def _features(of_pages: list[list[Block]], names: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(page) for page in of_pages if page], int)
    all_blocks = [block for page in of_pages for block in page]
    paths: dict[str, int] = {}
    path_of = np.array([paths.setdefault(block.above, len(paths)) for block in all_blocks], int)
    signs = np.zeros((len(paths), len(names)), np.float32)
    for above, row in paths.items():
        signs[row, [names[name] for name in above.split() if name in names]] = 1
    size = np.array([len(block.text) for block in all_blocks], np.float32)
    shape = np.column_stack(
        [
            np.ones(len(all_blocks)),
            np.log1p(size) / 5,
            np.minimum([block.linked for block in all_blocks] / np.maximum(size, 1), 1),
            [block.text[-1] in ".!?:;\"'" for block in all_blocks],
            [block.text[0] in "©|•" for block in all_blocks],
        ]
    ) if all_blocks else np.zeros((0, 5))
    return np.column_stack([shape, signs[path_of]]), lengths


@lru_cache(maxsize=1)
def train(pages: int = TRAINING_PAGES) -> TextModel:
    """Learn from `pages` labelled pages; no data is read."""
    labelled = labelled_pages(pages)
    of_pages = [blocks(html) for html, _ in labelled]
    found = sorted({name for page in of_pages for block in page for name in block.above.split()})
    names = {name: k for k, name in enumerate(found)}
    features, lengths = _features(of_pages, names)
    truth = np.array([block.text in main for page, (_, main) in zip(of_pages, labelled, strict=True) for block in page], int)
    return TextModel(names, LinearChainCRF.fit(features, truth, lengths, l2=1e-3))


def extract(df: DataFrame, html: str = "html", to: str = "text", model: TextModel | None = None) -> DataFrame:
    """Add `to`, the main text of each whole page: its blocks in order, joined by two line feeds.

    Character references are decoded and white space within a block becomes one space. A NULL
    page, or one without main text, gives an empty text. A column that already has the name
    `to` is replaced; all others stay.
    """
    model = model or train()

    @F.arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            groups = text_groups(value.as_py() for value in pages)
            yield pa.array([text for group in groups for text in model.main_texts(group)], pa.string())

    return df.withColumn(to, main_text(F.col(html)))
