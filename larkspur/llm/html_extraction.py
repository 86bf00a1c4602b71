"""Main text of web pages, by message passing on the document tree.

Every element is either part of the main text (or holds it) or not. Its tag, its class, id and role words and the share of
its text that is linked speak for one or the other, and elements tend to agree with the one around them. Both
kinds of potential are counted on labelled pages. Sum-product messages up and down the tree then give each element's
exact marginal, and the text of elements that are more likely main text than not is kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+)>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|data-drop)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAMED = re.compile("class|id|role|data-drop", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
NEVER_TEXT = RAW | frozenset("head template noscript svg math object canvas audio video select option button datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark meter output q s samp "
                   "select small span strike strong sub sup time tt u var wbr".split())
#: Elements that a new element of the same row ends, if their own end tag is missing.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
_SCOPES = frozenset("table ul ol dl select article section div td th body".split())


@dataclass(slots=True)
class Element:
    parent: int
    tag: str
    words: tuple[str, ...] = ()
    dropped: bool = False
    text: int = 0
    linked: int = 0


def parse_page(html: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """The page's elements, parents first, and its pieces of text as (element, block, text).

    Block elements start a new block where they begin and end; a line break inside a block is white space. Missing end tags are
    supplied as browsers do for paragraphs, list items and table cells, and end tags without a start are ignored.
    """
    elements, pieces, open_ = [Element(-1, "body")], [], [0]
    names = Counter()  # how many open elements have each tag, so that stray end tags cost no search
    at = block = 0

    def close(depth: int) -> None:
        names.subtract(elements[e].tag for e in open_[depth:])
        del open_[depth:]

    while at <= len(html):
        token = _TOKEN.search(html, at)
        if text := html[at:token.start() if token else len(html)]:
            pieces.append((open_[-1], block, unescape(text)))
        if not token:
            break
        at, tag = token.end(), (token[2] or "").lower()
        if not tag or tag in ("html", "body"):  # the first element stands for both, as they may be missing
            continue
        breaks = tag not in INLINE and tag not in NEVER_TEXT
        block += breaks
        if token[1]:
            if names[tag]:
                close(next(d for d in range(len(open_) - 1, 0, -1) if elements[open_[d]].tag == tag))
            continue
        if breaks:
            close(_implied_end(elements, open_, {"p"} | ENDED_BY.get(tag, set())))
        elements.append(Element(open_[-1], tag, *_names(token[3]) if _NAMED.search(token[3]) else ()))
        if tag == "br":
            pieces.append((open_[-1], block, " "))
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag not in VOID:
            open_.append(len(elements) - 1)
            names[tag] += 1
    return elements, pieces


@lru_cache(10_000)
def _names(attributes: str) -> tuple[tuple[str, ...], bool]:
    """The words in an element's class, id and role, and whether it is marked as dropped."""
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
    words = (w.lower() for k in ("class", "id", "role") for w in _NAME_PART.findall(found.get(k, "")))
    return tuple(dict.fromkeys(words)), "data-drop" in found


def _implied_end(elements: list[Element], open_: list[int], tags: set[str]) -> int:
    """From which depth on the open elements end before a new one that ends ``tags``."""
    end = len(open_)
    for depth in range(len(open_) - 1, 0, -1):
        tag = elements[open_[depth]].tag
        if tag in tags:
            end = depth
        elif tag in _SCOPES:
            break
    return end


def _linked_thirds(elements: list[Element], pieces: list[tuple[int, int, str]]) -> list[int]:
    """For each element how much of its text is links: 0 for none, else 1 to 3 thirds."""
    for element, _, text in pieces:
        elements[element].text += len(text)
    for e in reversed(elements[1:]):
        above = elements[e.parent]
        above.text += e.text
        above.linked += e.text if e.tag == "a" else e.linked
    return [math.ceil(3 * e.linked / e.text) if e.linked else 0 for e in elements]


def _features(tag: str, around: str, words: tuple[str, ...], linked: int) -> list[str]:
    return [f"<{tag}>", f"<{around}><{tag}>", f"linked:{linked}", *words]


@dataclass(frozen=True)
class PageModel:
    """Log-odds of each feature for main text, and how often inline and block elements agree with the one around them."""
    odds: dict[str, float]
    stays: dict[tuple[bool, bool], float]
    known: dict[tuple, float] = field(default_factory=dict, repr=False, compare=False)

    def marginals(self, elements: list[Element], pieces: list[tuple[int, int, str]]) -> list[float]:
        """For each element the probability of being main text, given the whole tree."""
        own = [self.own(e.tag, elements[e.parent].tag if i else "", e.words, linked)
               for i, (e, linked) in enumerate(zip(elements, _linked_thirds(elements, pieces)))]
        n = len(elements)
        below, up, above = own[:], [1.0] * n, [1.0] * n
        for i in range(n - 1, 0, -1):  # upward: what each subtree says about the element around it
            inside, outside = self.edge(elements[i])
            up[i] = (inside * below[i] + 1 - inside) / (outside * below[i] + 1 - outside)
            below[elements[i].parent] = _bounded(below[elements[i].parent] * up[i])
        for i in range(1, n):  # downward: what all the rest says about each element
            inside, outside = self.edge(elements[i])
            parent = elements[i].parent
            rest = above[parent] * below[parent] / up[i]
            above[i] = _bounded((inside * rest + outside) / ((1 - inside) * rest + 1 - outside))
        return [b * a / (1 + b * a) for b, a in zip(below, above)]

    def own(self, *seen) -> float:
        """The odds that an element's own features give it."""
        if seen not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[seen] = math.exp(max(-30.0, min(30.0, sum(self.odds.get(f, 0.0) for f in _features(*seen)))))
        return self.known[seen]

    def edge(self, element: Element) -> tuple[float, float]:
        """How likely the element is main text if the one around it is, and if that one isn't."""
        inline = element.tag in INLINE
        return self.stays[inline, True], self.stays[inline, False]


def _bounded(odds: float) -> float:
    return min(max(odds, 1e-100), 1e100)


def fit_pages(pages: list[str], smoothing: float = 0.1) -> PageModel:
    """Count the potentials on labelled pages, in which ``data-drop`` marks elements that aren't main text."""
    counts, totals, edges = {True: Counter(), False: Counter()}, Counter(), Counter()
    for page in pages:
        elements, pieces = parse_page(page)
        kept: list[bool] = []
        for element, linked in zip(elements, _linked_thirds(elements, pieces)):
            features = _features(element.tag, elements[element.parent].tag if kept else "", element.words, linked)
            around = element.parent < 0 or kept[element.parent]
            kept.append(around and not element.dropped)
            if element.tag not in NEVER_TEXT:
                edges[element.tag in INLINE, around, kept[-1]] += 1
                counts[kept[-1]].update(features)
                totals[kept[-1]] += 1
    odds = {f: math.log((counts[True][f] + smoothing) / (totals[True] + 2 * smoothing))
            - math.log((counts[False][f] + smoothing) / (totals[False] + 2 * smoothing)) for f in counts[True] | counts[False]}
    return PageModel(odds, {(inline, around): (edges[inline, around, True] + smoothing) / (
        edges[inline, around, True] + edges[inline, around, False] + 2 * smoothing) for inline in (True, False) for around in (True, False)})


def default_model() -> PageModel:
    """The model learned from the labelled pages that come with the library."""
    source = files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return fit_pages(re.findall(r"<page>(.*?)</page>", source, re.S))


def main_text(html: str | None, model: PageModel) -> str:
    """The page's main text: a line for each block, white space inside it reduced to single spaces."""
    elements, pieces = parse_page(html or "")
    likely = model.marginals(elements, pieces)
    hidden = [False] * len(elements)
    for i, e in enumerate(elements):
        hidden[i] = e.tag in NEVER_TEXT or e.parent >= 0 and hidden[e.parent]
    blocks: dict[int, list[str]] = {}
    for element, block, text in pieces:
        if likely[element] >= 0.5 and not hidden[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(texts).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, model: PageModel | None = None, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)``, one row per input row; null and empty pages give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h, shared.value) for h in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
