"""The main text of web pages, from their markup alone.

The standard library's parser reports tags and text as it reads. Text between block tags
makes a line; its text-to-tag ratio is high in articles and low in link lists. The ratios
are smoothed with a Gaussian, and a threshold splits the lines into two clusters. The lines
of the high one mark the content regions. Elements without an article's text, such as menus
and small forms, are left out beforehand.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl
    dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu
    nav ol option p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without article text.
APART = frozenset("""aside button canvas datalist dialog embed footer head header iframe input
    menu nav noscript object option script search select style svg template textarea title""".split())
#: Names in a class, id or role that say the same.
APART_NAME = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary
    |contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter
    |notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe
    |toolbar|widget)(?:$|[\s_-])""", re.I | re.X)
#: Those of them whose parts are often articles of their own.
REPLY_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|promo\w*|related|sponsor\w*)"
                        r"(?:$|[\s_-])", re.I)
HOME = frozenset(("article", "main"))
#: Elements that can be in a page's head. Any other one ends it, as its end tag may be missing.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that hold the blocks of a text, or the whole page.
CONTAINER = HOME | frozenset(("html", "body", "center", "div", "section", "td"))
HEADING = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements whose end tag may be missing: which ones each of them ends, and what keeps those open.
ENDS = {"li": (("li",), ("menu", "ol", "ul")), "dt": (("dt", "dd"), ("dl",)),
        "dd": (("dt", "dd"), ("dl",)), "td": (("td", "th"), ("table",)),
        "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
        "option": (("option",), ("datalist", "select"))}


class Lines(HTMLParser):
    """Collects the elements of a page, numbered in order of their start tags, and its lines:
    pieces of text with their element, number of tags, whether a heading, and the element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.names = [""]
        self.parents = [0]
        self.apart = [False]
        self.named = [False]
        self.replies = [False]
        self.links = [False]
        self.lines: list[tuple[list[tuple[int, str]], int, bool, int]] = []
        self.open = [0]
        #: Where in ``open`` the elements of each name are.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.parts: list[tuple[int, str]] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.parts:
            heading = any(self.places[name] for name in HEADING)
            self.lines.append((self.parts, self.tags, heading, self.open[-1]))
            self.parts, self.tags = [], 0

    def end(self, place: int) -> None:
        """Close the open element at a place, with all those in it."""
        while len(self.open) > place:
            self.places[self.names[self.open.pop()]].pop()

    def innermost(self, names: tuple[str, ...]) -> int:
        """The place of the innermost open element with one of these names, or 0."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=0)

    def end_head(self, whole: bool = False) -> None:
        """Close the head if it is the innermost element, or wherever it is open."""
        if (heads := self.places["head"]) and (whole or heads[-1] == len(self.open) - 1):
            self.end(heads[0 if whole else -1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag in BLOCK:
            self.end_line()
            if self.names[self.open[-1]] == "p":
                self.end(len(self.open) - 1)
        if tag in ENDS:
            ended, around = ENDS[tag]
            if (place := self.innermost(ended)) > self.innermost(around):
                self.end(place)
        self.tags += 1
        if tag == "br":
            self.parts.append((self.open[-1], " "))
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        parent = self.open[-1]
        self.places[tag].append(len(self.open))
        self.open.append(len(self.names))
        self.names.append(tag)
        self.parents.append(parent)
        self.links.append(self.links[parent] or tag == "a" and all(k != "name" for k, _ in attrs))
        self.apart.append(tag in APART)
        named = tag not in ("html", "body") and tag not in HOME and bool(APART_NAME.search(names))
        self.named.append(named or tag == "form")
        self.replies.append(named and bool(REPLY_NAME.search(names)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_line()
        self.tags += 1
        if self.places[tag]:
            self.end(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        self.parts.append((self.open[-1], data))

    def left_out(self) -> list[bool]:
        """Which elements are left out, with all they hold.

        A form, or an element with a name of boilerplate, may be the layout around the content. It
        stays where it holds a main element, an article or most of the page's text. Comments and
        the like can be made of articles, so they need most of the text and every article.
        """
        out = self.apart[:1]
        for parent, apart in zip(self.parents[1:], self.apart[1:]):
            out.append(apart or out[parent])
        if not any(self.named):
            return out
        size, mains, homes = ([0] * len(out) for _ in range(3))
        for parts, *_ in self.lines:
            for e, part in parts:
                size[e] += 0 if out[e] else len(part.strip())
        for e in range(len(out) - 1, 0, -1):
            if not out[e]:
                mains[e] += self.names[e] == "main"
                homes[e] += self.names[e] in HOME
            for sums in (size, mains, homes):
                sums[self.parents[e]] += sums[e]
        for e in range(1, len(out)):
            most = 2 * size[e] > size[0]
            layout = mains[e] or (most and homes[e] == homes[0] if self.replies[e]
                                  else most or homes[e])
            out[e] = out[e] or out[self.parents[e]] or self.named[e] and not layout
        return out


@dataclass
class Line:
    """A line of text, with the tags since the line before it."""

    text: str
    tags: int
    heading: bool
    element: int
    #: All of its text is in links.
    linked: bool


def text_lines(page: Lines) -> list[Line]:
    """The lines with text outside the elements that are left out."""
    out, lines, tags = page.left_out(), [], 0
    for parts, more, heading, element in page.lines:
        tags += more
        kept = [(e, part) for e, part in parts if not out[e]]
        if text := " ".join("".join(part for _, part in kept).split()):
            linked = all(page.links[e] for e, part in kept if not part.isspace())
            lines.append(Line(text, tags, heading, element, linked))
            tags = 0
    return lines


def content_lines(lengths: np.ndarray, tags: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the cluster of high text-to-tag ratios after smoothing.

    The ratios count by their logarithms, so that a very long paragraph doesn't set the others
    apart from it.
    """
    ratios = np.log1p(lengths / np.maximum(tags, 1))
    reach = np.arange(-3, 4)
    bell = np.exp(-reach ** 2 / (2 * sigma ** 2))
    smooth = np.convolve(ratios, bell, "full")[3:-3] / np.convolve(
        np.ones(len(ratios)), bell, "full")[3:-3]
    cut = smooth.mean()
    for _ in range(20):  # the threshold halfway between the means of the clusters it makes
        high = smooth >= cut
        if high.all():
            break
        cut = (smooth[high].mean() + smooth[~high].mean()) / 2
    return smooth >= min(cut, smooth.max())


def region(page: Lines, lines: list[Line], high: np.ndarray) -> np.ndarray:
    """Which lines are in the smallest container that holds all high ones and another line.

    Where that is the whole page, lines of links before and after the high ones are not. Headings
    right before the region belong to it.
    """
    at = np.array([line.element for line in lines])
    last, held = list(range(len(page.names))), np.bincount(at, minlength=len(page.names)).tolist()
    for e in range(len(last) - 1, 0, -1):
        last[page.parents[e]] = max(last[page.parents[e]], last[e])
        held[page.parents[e]] += held[e]
    box, end = int(at[high].min()), int(at[high].max())
    while box and (last[box] < end or held[box] == 1 or page.names[box] not in CONTAINER):
        box = page.parents[box]
    inside = (at >= box) & (at <= last[box])
    places = np.flatnonzero(high)
    if page.names[box] in ("", "html", "body"):
        inside &= ~np.array([line.linked for line in lines])
        inside[places[0]:places[-1] + 1] = True
    first = int(np.flatnonzero(inside)[0])
    while first and lines[first - 1].heading:
        first -= 1
        inside[first] = True
    return inside


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in order, an empty line between them.

    Where article and main elements hold most of the text in the high cluster, they are the
    content, all of them and with their short lines. On other pages the container around the
    high cluster is content as well. A page without text gives an empty string. The time grows
    with the page's length, also where end tags are missing.
    """
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = text_lines(page)
    if not lines:
        return ""
    lengths = np.array([len(line.text) for line in lines], float)
    high = content_lines(lengths, np.array([line.tags for line in lines], float))
    homes = [False]
    for parent, tag in zip(page.parents[1:], page.names[1:]):
        homes.append(homes[parent] or tag in HOME)
    chosen = np.array([homes[line.element] for line in lines])
    if lengths[high & chosen].sum() <= lengths[high & ~chosen].sum():
        chosen |= region(page, lines, high)
    return "\n\n".join(line.text for line, kept in zip(lines, chosen) if kept)


def extract_text(html: str | Column) -> Column:
    """``main_text`` as a column expression; null gives an empty string."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)
