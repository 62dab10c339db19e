"""The main text of web pages, as the best-scoring stretch of words and tags.

A page is read as a sequence of words and tags. Words score one point, or
a small part of it if the nearest marked element about them tells of something else
than main text; tags cost points.
One linear scan finds the contiguous stretch with the highest sum. The marks of
elements and the costs of tags are learned from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, strings, type_of
from feedpulse.llm.page_examples import LABELLED_PAGES

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|template|noscript|textarea|select|option|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
      | <[!?/][^>]*+>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: A word in a class name; letters between digits belong to generated names.
WORD = re.compile(r"(?<![^\W_])[a-z]+(?=\d*(?:[\W_]|$))")
LABEL = re.compile(r'data-label="(\w+)"')
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Part of their cost that tags keep within an article element, where few of them part text from other things.
WITHIN = 0.01
#: What a word counts in elements marked as something else than main text, against one elsewhere.
MARKED = 0.1
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _marks(name: str, attributes: str) -> frozenset[str]:
    """An element's tag name, and its classes, ids and roles as ``.`` and their words,
    such as ``.site.header``. Those of ``body`` and ``html`` tell of the page's
    layout, not of their text."""
    if name in ("html", "body"):
        return frozenset([name])
    named = " ".join(filter(None, sum(NAMES.findall(attributes), ()))) if "=" in attributes else ""
    return frozenset([name, *("." + ".".join(words) for n in named.split() if (words := WORD.findall(n.lower())))])


def _read(html: str) -> Iterable[tuple[str, str, tuple]]:
    """(text, tag, open elements) triples: each run of text with the tag after it
    and the block elements about it. Elements that are never closed end with the
    one about them; a paragraph also ends at the next block."""
    opened, at = [], 0
    for found in TAG.finditer(html):
        text, at = html[at : found.start()], found.end()
        closing, name, attributes = found[2], found[3], found[4]
        name = name.lower() if name else ""
        yield text, name, tuple(opened)
        if not name or name in INLINE or name in VOID:
            continue
        if closing:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    break
            continue
        if opened and opened[-1][0] == "p":
            opened.pop()
        if not attributes.endswith("/"):
            opened.append((name, _marks(name, attributes), attributes))
    yield html[at:], "", tuple(opened)


def best_stretch(gains: list[float], costs: list[float]) -> tuple[float, int, int]:
    """The highest sum of a contiguous stretch and its bounds, in one pass. A stretch
    gains from each of its runs and pays for the tags between them."""
    best, total, start, bounds = 0.0, 0.0, 0, (0, 0)
    for i, (gain, cost) in enumerate(zip(gains, costs)):
        if total <= 0:
            total, start = 0.0, i
        total += gain
        if total > best:
            best, bounds = total, (start, i + 1)
        total -= cost
    return best, *bounds


class PageModel:
    """What was learned: ``other``, the tags and the words of class names that go
    with elements without main text, and ``cost``, what each tag takes off a stretch's sum."""

    def __init__(self, pages: Iterable[str] = LABELLED_PAGES):
        words, tags = {"main": Counter(), "other": Counter()}, {"main": Counter(), "other": Counter()}
        for page in pages:
            for text, tag, opened in _read(page):
                labels = [m[1] for _, _, attributes in opened if (m := LABEL.search(attributes))]
                if labels:
                    for mark in {part for _, marks, _ in opened for mark in marks for part in self._parts(mark)}:
                        words[labels[-1]][mark] += len(text.split())
                    tags[labels[-1]][tag] += 1
        share = {mark: words["main"][mark] / max(1, words["main"][mark] + words["other"][mark])
                 for mark in words["main"] | words["other"]}
        self.other = frozenset(mark for mark, main in share.items() if main < 0.2)
        self.core = frozenset(mark for mark, main in share.items() if mark in ("article", "main") and main >= 0.2)
        self.cost = {tag: 0.1 + 0.6 * (tags["other"][tag] + 1) / (tags["main"][tag] + tags["other"][tag] + 2)
                     for tag in tags["main"] | tags["other"]}

    @staticmethod
    def _parts(mark: str) -> list[str]:
        return ["." + word for word in mark[1:].split(".")] if mark[0] == "." else [mark]

    def _telling(self, marks: frozenset[str]) -> set[str]:
        """The marks that tell of something else than main text: at least half of their
        words do, or the last one, which names the thing."""
        found = set()
        for mark in marks:
            known = [part in self.other for part in self._parts(mark)]
            if known[-1] or 2 * sum(known) >= len(known):
                found.add(mark)
        return found

    def extract(self, html: str) -> str:
        """The main text, its blocks joined by single spaces; empty if there is none."""
        runs = [(text, tag, [marks for _, marks, _ in opened]) for text, tag, opened in _read(html)]
        telling = {marks: self._telling(marks) for marks in {m for _, _, opened in runs for m in opened}}
        core = {name for marks, found in telling.items() if not found for name in marks & self.core}
        inside = [not core or any(core & marks for marks in opened) for _, _, opened in runs]
        other = [self._is_other(opened, telling) for _, _, opened in runs]
        best, text = self._stretch(runs, inside, [i and not o for i, o in zip(inside, other)], bool(core))
        if any(i and o for i, o in zip(inside, other)):
            marked, whole = self._stretch(runs, inside, inside, bool(core))
            if marked * MARKED > best:
                return whole
        return text

    def _stretch(self, runs: list[tuple], inside: list[bool], counted: list[bool], core: bool) -> tuple[float, str]:
        """The highest sum of a stretch, and the text of the ``counted`` runs in it."""
        gains = [len(text.split()) if c else 0 for (text, _, _), c in zip(runs, counted)]
        costs = [self.cost.get(tag, 0.4) * (WITHIN if core and i else 1) for (_, tag, _), i in zip(runs, inside)]
        best, start, end = best_stretch(gains, costs)
        parts = [(text if gain else "") + ("" if tag in INLINE else "\n")
                 for (text, tag, _), gain in zip(runs[start:end], gains[start:end])]
        return best, " ".join(unescape("".join(parts)).split())

    def _is_other(self, opened: list[frozenset[str]], telling: dict[frozenset[str], set[str]]) -> bool:
        """Whether the nearest marked element holds no main text. An article's own
        header belongs to it; a page's header does not."""
        for k in range(len(opened) - 1, -1, -1):
            found = telling[opened[k]]
            if found and not (all(m.endswith("header") for m in found) and any(m & self.core for m in opened[:k])):
                return True
            if opened[k] & self.core:
                return False
        return False


def main_texts(pages: DataFrame, keep: list[str] = (), model: PageModel | None = None, id_col: str = "page_id",
               html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: its id, the columns in ``keep``, and ``text``,
    the main text of its HTML.

    Null, empty and wordless pages give an empty text. Character references are
    decoded, white space becomes single spaces. Repeated rows each give a row;
    other columns are not read.
    """
    model = model or PageModel()
    slim = pages.select(F.col(html_col).alias("html"), F.struct(id_col, *keep).alias("row"))

    def work(batches):
        for batch in slices(batches):
            texts = pa.array([model.extract(h) for h in strings(batch.column(0))], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(1), texts], ["row", "text"])

    return slim.mapInArrow(work, f"row {type_of(slim, 'row')}, text string").select("row.*", "text")
