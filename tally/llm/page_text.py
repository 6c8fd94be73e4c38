"""Main text of web pages from a tree-structured graphical model.

Block elements of a page, and named elements within a line, are the nodes of a
tree, each either main text or not. A node's tag, names and links speak for one of the two; a potential
between parent and child says how often one follows the other. Messages
passed up from the leaves and down from the root give each node's exact
probability of being main text. All rates are counted on labelled pages.

Defined cases: null and empty pages give an empty text; pages cut off in the
middle keep the text before the cut; broken nesting is repaired as browsers
do; pages are read whole and every input row gives one output row.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.labelled_pages import LAYOUT_NAMES, labelled_pages

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|</[^>]*(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
NAME_WORDS = re.compile(r"[a-z]+")
NAMING = {"class", "id", "role", "itemprop"}

#: Elements without an end tag, elements whose inside is never text, and elements within a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style title template noscript textarea svg math iframe object canvas audio video".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt s samp small span strike strong sub "
    "sup time tt u var".split()
)
#: Hidden elements that may close themselves, as ``<svg/>`` does.
DRAWN = {"svg", "math"}
#: Elements that start a part of the page even without a name.
PARTS = set("article aside body dialog fieldset footer form header main nav".split())
#: Open elements that a new element of the given kind ends, as far as the listed containers.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


class Page:
    """Tree of a page's block elements, and its text pieces in order."""

    def __init__(self, source: str) -> None:
        self.parents, self.tags, self.names = [-1], ["html"], [()]
        self.marks: list[str | None] = [None]
        self.letters, self.linked = [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self._read(source)

    def _read(self, source: str) -> None:
        stack, links, at = [("html", 0)], 0, 0
        while at < len(source):
            found = MARKUP.search(source, at)
            end = found.start() if found else len(source)
            if end > at:
                text, node = html.unescape(source[at:end]), stack[-1][1]
                self.pieces.append((node, text))
                size = len(text.strip())
                self.letters[node] += size
                self.linked[node] += size if links > 0 else 0
            if not found:
                break
            at = found.end()
            closing, tag, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                links = 0 if closing else 1
            if tag in INLINE:
                self._inline(tag, rest, stack, bool(closing))
                continue
            self.pieces.append((-1, " "))
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag in DRAWN and rest.endswith("/"):
                continue
            elif tag in HIDDEN:
                after = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.I).search(source, at)
                at = after.end() if after else len(source)
            elif tag not in VOID:
                self._open(tag, rest, stack)

    def _inline(self, tag: str, rest: str, stack: list[tuple[str, int]], closing: bool) -> None:
        """Follow an element within a line: named ones, such as adverts, are nodes; others belong to their block."""
        depth = len(stack) - 1
        while stack[depth][0] in INLINE and stack[depth][0] != tag:
            depth -= 1
        inside = stack[depth][0] == tag
        if closing:
            if inside:
                del stack[depth:]
        elif tag != "a" and "=" in rest and (found := self._described(rest))[0]:
            self._add(tag, *found, stack)
        elif inside:
            stack.append((tag, stack[-1][1]))

    def _open(self, tag: str, rest: str, stack: list[tuple[str, int]]) -> None:
        ended, within = ENDS.get(tag, ({"p"}, {"table", "div", "article", "section", "body"}))
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in ended:
                del stack[k:]
                break
            if stack[k][0] in within:
                break
        self._add(tag, *self._described(rest), stack)

    def _described(self, rest: str) -> tuple[list[str], str | None]:
        """The names in an element's attributes, and its label on training pages."""
        names, mark = [], None
        for key, *value in ATTRIBUTE.findall(rest) if "=" in rest else ():
            if key.lower() in NAMING:
                names += [n for n in NAME_WORDS.findall("".join(value).lower()) if n not in LAYOUT_NAMES]
            elif key == "data-main":
                mark = "".join(value)
        return names, mark

    def _add(self, tag: str, names: list[str], mark: str | None, stack: list[tuple[str, int]]) -> None:
        self.parents.append(stack[-1][1])
        self.tags.append(tag)
        self.names.append(tuple(names))
        self.marks.append(mark)
        self.letters.append(0)
        self.linked.append(0)
        stack.append((tag, len(self.tags) - 1))

    def features(self) -> list[list[str]]:
        """Names of every node, its tag unless that is a plain box, and whether its own text is mostly links."""
        out = []
        for tag, names, letters, linked in zip(self.tags, self.names, self.letters, self.linked):
            found = [f"name:{n}" for n in set(names)]
            if tag not in ("div", "section"):
                found.append(f"tag:{tag}")
            if letters:
                found.append("links:" + ("most" if 2 * linked > letters else "few"))
            out.append(found)
        return out

    def kind(self, node: int) -> int:
        """2 within a line, 1 if the node is named or starts a part of the page, else 0: it then continues its parent."""
        return 2 if self.tags[node] in INLINE else int(bool(self.names[node]) or self.tags[node] in PARTS)

    def text(self, shares: list[float]) -> str:
        """The pieces whose node is main text, white space within and between blocks as one space."""
        return " ".join("".join([t for node, t in self.pieces if node < 0 or shares[node] >= 0.5]).split())


class TextModel:
    """Log odds of features, and potentials of parent-child pairs by kind of child; state 1 is main text."""

    def __init__(self, pages: list[str]) -> None:
        nodes, seen = Counter(), defaultdict(lambda: [0, 0])
        pairs = [[[1.0, 1e-3], [1e-3, 1.0]], [[1.0, 0.02], [1.0, 1.0]], [[1.0, 0.02], [0.1, 1.0]]]
        for page in map(Page, pages):
            states: list[int] = []
            for node, (mark, features) in enumerate(zip(page.marks, page.features())):
                above = states[page.parents[node]] if node else 1
                states.append(above if mark is None else int(mark == "yes"))
                nodes[states[node]] += 1
                for f in features:
                    seen[f][states[node]] += 1
                if node:
                    pairs[page.kind(node)][above][states[node]] += 1
        self.pairs = [[[p / sum(row) for p in row] for row in kind] for kind in pairs]
        self.evidence = {
            f: math.log((yes + 0.1) / nodes[1]) - math.log((no + 0.1) / nodes[0]) for f, (no, yes) in seen.items()
        }

    def shares(self, page: Page) -> list[float]:
        """Probability of being main text for every node, by sum-product message passing."""
        size, parents = len(page.tags), page.parents
        pairs = [self.pairs[page.kind(node)] for node in range(size)]
        up = []
        for features in page.features():
            odds = sum([self.evidence.get(f, 0.0) for f in features])
            up.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        sent = [0.5] * size
        for node in range(size - 1, 0, -1):  # children come after their parents
            yes, no, above = up[node], 1 - up[node], parents[node]
            (oo, om), (mo, mm) = pairs[node]
            to_other, to_main = oo * no + om * yes, mo * no + mm * yes
            sent[node] = to_main / (to_main + to_other)
            a, b = up[above] * sent[node], (1 - up[above]) * (1 - sent[node])
            up[above] = min(1 - 1e-12, max(1e-12, a / (a + b)))
        out = up[:]
        out[0] = 1.0  # the page as a whole has a main text
        for node in range(1, size):
            above = out[parents[node]]
            (oo, om), (mo, mm) = pairs[node]
            a, b = above / sent[node], (1 - above) / (1 - sent[node])  # without this node's own message
            from_main = a / (a + b)
            yes = (from_main * mm + (1 - from_main) * om) * up[node]
            no = (from_main * mo + (1 - from_main) * oo) * (1 - up[node])
            out[node] = yes / (yes + no)
        return out

    def extract(self, source: str | None) -> str:
        if not source:
            return ""
        page = Page(source)
        return page.text(self.shares(page))


def main_text(pages: DataFrame, source: str = "html", out: str = "text", labelled: list[str] | None = None) -> DataFrame:
    """Add ``out``, the main text of the page in ``source``; ``labelled`` replaces the built-in training pages."""
    model = TextModel(labelled or labelled_pages())

    @F.arrow_udf(T.StringType())
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([model.extract(s.as_py()) for s in sources], pa.string())

    return pages.withColumn(out, extract(pages[source]))
