"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that holds content or not.  A node's own potential comes
from its tag, the words of its class, id and role, how much text it holds and how much of that is
linked; a potential between parent and child says how often their states go together.  Messages
passed from the leaves up and from the root down give each node's exact marginal, and the text
of nodes that are content with a probability of a half or more is the page's main text.  The
potentials are counted on labelled pages, on top of a small prior on telling names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Elements that never have an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others separate what stands before and after them.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that can stand in a page's head; any other ends it, as its end tag may be left out.
IN_HEAD = set("base link meta noscript script style template title".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = set("head title script style template noscript iframe object svg math select textarea button datalist".split())
#: Starting one of these ends an open one of the same kind, as its end tag may be left out.
CLOSES_ITSELF = set("p li dt dd tr td th option".split())
#: Names that tell what an element is for, as tag or as word of a class, id or role.
NOT_CONTENT = set("""ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent contentinfo cookie
cookies copyright discussion footer form header login menu nav navbar navigation newsletter notice notices pager pagination popup
promo promoted recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget""".split())
#: Elements that are side parts however much they hold; others may stand around a whole page.
SIDE_PARTS = set("aside footer header menu nav".split())
#: A class with one of these tells how what is inside is laid out, as in "with-sidebar".
LAYOUT = set("has no with without".split())
CONTENT = set("article articlebody content entry main post story text".split())
PRIOR = 4.0
#: Weight of a name that tells of something else than content, and of content inside what holds none.
NEVER = -60.0


@dataclass
class Page:
    """Block elements in page order, the root first, and pieces of text with the one each stands in."""

    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[tuple[str, ...]] = field(default_factory=lambda: [("root",)])
    letters: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    pieces: list[tuple[int, str]] = field(default_factory=list)
    wrappers: set[int] = field(default_factory=set)


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open: list[tuple[str, int]] = [("root", 0)]
        self.hidden = 0
        self.links = 0

    def handle_starttag(self, tag, attrs):
        page = self.page
        if tag not in INLINE:
            page.pieces.append((self.open[-1][1], " "))
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in VOID:
            return
        if tag in CLOSES_ITSELF:
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] == tag:
                    self._close(place)
                    break
                if self.open[place][0] not in INLINE:
                    break
        self.links += tag == "a"
        if tag in INLINE:
            self.open.append((tag, self.open[-1][1]))
            return
        told = [re.findall("[a-z]+", name) for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()]
        self.hidden += tag in HIDDEN
        page.parents.append(self.open[-1][1])
        page.names.append((tag, *(word for words in told if LAYOUT.isdisjoint(words) for word in words)))
        page.letters.append(0)
        page.linked.append(0)
        self.open.append((tag, len(page.parents) - 1))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.page.pieces.append((self.open[-1][1], " "))
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self._close(place)
                return

    def _close(self, place: int) -> None:
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[place:])
        self.links -= sum(tag == "a" for tag, _ in self.open[place:])
        del self.open[place:]

    def handle_data(self, data):
        if not self.hidden:
            node = self.open[-1][1]
            self.page.pieces.append((node, data))
            self.page.letters[node] += len(data)
            self.page.linked[node] += len(data) * (self.links > 0)


def read_page(source: str | None) -> Page:
    """Elements and texts of a page; a tag cut off at the end of the page is dropped."""
    source = source or ""
    last = source.rfind("<")
    if last >= 0 and re.match(r"</?[a-zA-Z!]|<$", source[last:last + 3]) and ">" not in source[last:]:
        source = source[:last]
    reader = _Reader()
    reader.feed(source)
    reader.close()
    reader.page.wrappers = _wrappers(reader.page)
    return reader.page


def _side_names(names: tuple[str, ...]) -> bool:
    return not NOT_CONTENT.isdisjoint(names) and CONTENT.isdisjoint(names) and names[0] not in ("html", "body")


def _wrappers(page: Page) -> set[int]:
    """Elements around the content whose names tell of a side part, such as a form around a whole page.

    They hold nine tenths of the page's text, or half of it with an article or main element where
    no such element stands elsewhere.
    """
    named = {node for node, names in enumerate(page.names) if _side_names(names) and names[0] not in SIDE_PARTS}
    if not named:
        return named
    held, main, aside = page.letters.copy(), [False] * len(page.parents), [False] * len(page.parents)
    elsewhere = False
    for node in range(1, len(page.parents)):
        aside[node] = aside[page.parents[node]] or _side_names(page.names[node])
        main[node] = page.names[node][0] in ("article", "main") and NOT_CONTENT.isdisjoint(page.names[node][1:])
        elsewhere |= main[node] and not aside[node]
    for node in range(len(page.parents) - 1, 0, -1):
        held[page.parents[node]] += held[node]
        main[page.parents[node]] |= main[node]
    return {node for node in named if held[node] and (10 * held[node] >= 9 * held[0] or main[node] and not elsewhere and 2 * held[node] >= held[0])}


def _features(page: Page, node: int) -> set[str]:
    """Tag, names and kind of text.  A name that tells of content outweighs others beside it."""
    letters = page.letters[node]
    size = "none" if not letters else "short" if letters < 40 else "middle" if letters < 200 else "long"
    names = set(page.names[node])
    if names & CONTENT or names & {"html", "body"} or node in page.wrappers:
        names -= NOT_CONTENT
    return names | {f"{size} {'linked' if 2 * page.linked[node] > letters else 'plain'} text"}


@dataclass(frozen=True)
class Potentials:
    """Log-odds of content for each feature, and log potentials of (parent state, child state)."""

    weight: dict[str, float]
    pair: tuple[tuple[float, float], tuple[float, float]]

    def own(self, page: Page, node: int) -> float:
        return sum(self.weight.get(f, 0.0) for f in _features(page, node))


def labelled_nodes(page: Page) -> list[bool]:
    """Labels told by a page's own markup.

    Inside an article or main element all holds content but parts named as something else; the
    elements around it hold content too.
    """
    inside, labels = [False], [False]
    for node in range(1, len(page.parents)):
        inside.append((inside[page.parents[node]] or page.names[node][0] in ("article", "main")) and not _features(page, node) & NOT_CONTENT)
        labels.append(inside[-1])
    for node in range(len(labels) - 1, 0, -1):
        labels[page.parents[node]] |= labels[node]
    return labels


def learn_potentials(pages: DataFrame, sample: int = 2000) -> Potentials:
    """Count potentials on about `sample` pages of column `html` whose markup names an article or main part."""
    rows = pages.select("html").where(F.lower("html").rlike("<(article|main)[ >]"))
    share = sample / max(1, rows.count())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for source in batch["html"]:
                page = read_page(source)
                labels = labelled_nodes(page)
                told = [False]
                for node in range(1, len(labels)):
                    own = _features(page, node)
                    told.append(told[page.parents[node]] or bool(own & NOT_CONTENT))
                    if not told[node]:  # else the name alone explains the label, not the tags below it
                        counts.update((f, labels[node]) for f in own)
                        counts[f"<{int(labels[page.parents[node]])}", labels[node]] += 1
        yield pd.DataFrame([(f, int(y), n) for (f, y), n in counts.items()], columns=["feature", "label", "n"])

    picked = rows.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30))
    found = (picked.mapInPandas(count, "feature string, label int, n long")
             .groupBy("feature", "label").agg(F.sum("n").alias("n")).where("n > 1 or feature like '<%'").collect())
    counts = {(r["feature"], r["label"]): r["n"] for r in found}
    totals = [1 + sum(counts.get((f"<{p}", y), 0) for p in (0, 1)) for y in (0, 1)]
    weight = {}
    for f in {f for f, _ in counts if f[0] != "<"} | NOT_CONTENT | CONTENT:
        seen = math.log((counts.get((f, 1), 0) + 1) / (totals[1] + 2)) - math.log((counts.get((f, 0), 0) + 1) / (totals[0] + 2))
        known = (f, 0) in counts or (f, 1) in counts
        weight[f] = NEVER if f in NOT_CONTENT else 0.5 * seen * known + PRIOR * (f in CONTENT)
    for size in ("short", "middle", "long"):
        weight[f"{size} linked text"] = -PRIOR
    both = [counts.get(("<1", y), 0) + 1 for y in (0, 1)]
    return Potentials(weight, ((0.0, NEVER), (math.log(both[0] / sum(both)), math.log(both[1] / sum(both)))))


def marginals(page: Page, potentials: Potentials) -> list[float]:
    """Probability of each element being content, by one pass of messages up the tree and one down.

    An element that its name rules out says nothing about what it stands in.
    """
    n = len(page.parents)
    pair = potentials.pair
    up = [(0.0, potentials.own(page, node)) for node in range(n)]
    sent = [(0.0, 0.0)] * n
    for node in range(n - 1, 0, -1):
        no, yes = up[node]
        if yes <= no + NEVER / 2:
            continue
        message = tuple(_log_sum(no + pair[state][0], yes + pair[state][1]) for state in (0, 1))
        sent[node] = message
        parent = page.parents[node]
        up[parent] = (up[parent][0] + message[0], up[parent][1] + message[1])
    belief = list(up)
    for node in range(1, n):
        of = belief[page.parents[node]]
        rest = (of[0] - sent[node][0], of[1] - sent[node][1])
        down = [_log_sum(rest[0] + pair[0][state], rest[1] + pair[1][state]) for state in (0, 1)]
        belief[node] = (up[node][0] + down[0], up[node][1] + down[1])
    return [1 / (1 + math.exp(min(700.0, no - yes))) for no, yes in belief]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def main_text(source: str | None, potentials: Potentials) -> str:
    """Text of a page's content elements, all white space as single spaces."""
    page = read_page(source)
    content = marginals(page, potentials)
    return " ".join("".join(text if text == " " or content[node] >= 0.5 else " " for node, text in page.pieces).split())


def extract_text(pages: DataFrame, potentials: Potentials) -> DataFrame:
    """Add `text`, the main text of column `html`; a null or empty page, or one without content, gives ''."""
    shared = pages.sparkSession.sparkContext.broadcast(potentials)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(source, shared.value) for source in batch], dtype=object)

    return pages.withColumn("text", extract("html"))
