"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters outside links for each tag in
it. The element whose children have the largest sum of densities is the core of the
article. The densities on the path from the core up to the page's body then tell
which of the core's surroundings belong to the article too.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    r"(?:(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[^>]*+(?:>|\Z))",
    re.S,
)
_NAMES = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements whose content is not markup; it ends at the element's own end tag.
_RAW = {n: re.compile(rf"</{n}(?=[\s/>])", re.I) for n in "script style textarea title noscript iframe xmp noembed template".split()}
# An opening tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = set("ul ol dl table tbody thead tfoot select".split())
_NOT_TEXT = set("head nav aside footer form button select svg canvas object audio video menu dialog map".split())
_NOT_TEXT_ROLES = set("navigation banner complementary contentinfo search form dialog alert alertdialog menu menubar toolbar".split())
# Words in classes and ids that name parts of a page other than its article.
_NOT_TEXT_NAMES = set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored sponsors promo promotion promoted banner"
    " cookie cookies consent gdpr notice notices notification popup modal overlay paywall newsletter subscribe subscription signup"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead sidebar sidebars widget widgets"
    " footer copyright comment comments commenting disqus respond replies share sharing social related recommended recommendations"
    " login search skip".split()
)
# An element holds nearly all text if all else has so many times fewer characters.
MOSTLY = 10
_ABOUT_LAYOUT = {"has", "no", "with", "without"}  # has-sidebar names a page layout, not a sidebar


def _other_part(name: str, attributes: str, in_article: bool, nested: bool) -> str | None:
    """Whether an element is a part of the page other than its article: by its ``kind``, or
    just by a ``label``, its class or id. Labels don't count for an article that is not
    ``nested`` in another, as they may name its topic."""
    if name in _NOT_TEXT or name == "header" and not in_article:
        return "kind"
    if not attributes or name in ("html", "body", "main"):
        return None
    found = None
    for key, value in _NAMES.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true":
            return "kind"
        if key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return "kind"
        if key == "role" and value.lower() in _NOT_TEXT_ROLES:
            return "kind"
        if key in ("class", "id") and (nested or name != "article"):
            for label in value.split():
                words = [w.lower() for w in _WORD.findall(label)]
                named = {w for i, w in enumerate(words) if not (i and words[i - 1] in _ABOUT_LAYOUT)}
                if named & _NOT_TEXT_NAMES or "header" in named and not in_article and name != "article":
                    found = "label"
    return found


class _Page:
    """Elements in page order, with the texts between their tags. The element ``wanted``
    is never left out because of its label."""

    def __init__(self, html: str, wanted: int = -1) -> None:
        self.names, self.parents, self.ends = ["page"], [-1], [0]
        self.chars, self.linked, self.tags = [0], [0], [1]
        self.pieces: list[tuple[int, str | None]] = []  # None parts two blocks
        self._open = [0]
        self._depths: dict[str, list[int]] = {}  # where in _open elements of each name are
        self._wanted = wanted
        self.labelled: dict[int, int] = {}  # characters of elements left out because of a label
        self._skipping = 0  # the open element that is left out with all it holds
        self._read(html)
        self._close(0)

    def _read(self, html: str) -> None:
        at = 0
        while match := _MARKUP.search(html, at):
            self._text(html[at : match.start()])
            at = match.end()
            name = (match["name"] or "").lower()
            if not name:
                continue
            if match["end"]:
                self._end(name)
            elif name in _RAW:
                end = _RAW[name].search(html, at)
                at = end.start() if end else len(html)
            else:
                self._start(name, match["attributes"] or "")
        self._text(html[at:])

    def _text(self, raw: str) -> None:
        if self._skipping in self.labelled:
            self.labelled[self._skipping] += len(raw.strip())
        if raw and not self._skipping:
            text = unescape(raw) if "&" in raw else raw
            node = self._open[-1]
            self.pieces.append((node, text))
            n = len(text.strip())
            self.chars[node] += n
            if self._last("a"):
                self.linked[node] += n

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK:
            self._close_last({"p"}, set())
        if name in _ENDS:
            self._close_last(_ENDS[name], _HOLDS)
        self._part(name)
        if name in _VOID:
            return
        self.names.append(name)
        self.parents.append(self._open[-1])
        for values, first in ((self.ends, 0), (self.chars, 0), (self.linked, 0), (self.tags, 1)):
            values.append(first)
        node = len(self.names) - 1
        if not self._skipping:
            nested = self._last("article") > 0
            other = _other_part(name, attributes, nested or self._last("main") > 0, nested)
            if other == "kind" or other and node != self._wanted:
                self._skipping = node
                if other == "label":
                    self.labelled[node] = 0
        self._depths.setdefault(name, []).append(len(self._open))
        self._open.append(node)

    def _last(self, *names: str) -> int:
        """Depth of the innermost open element with one of the names, or 0."""
        return max((self._depths[name][-1] for name in names if self._depths.get(name)), default=0)

    def _part(self, name: str) -> None:
        if not self._skipping:
            if name in _BLOCK:
                self.pieces.append((self._open[-1], None))
            elif name in ("br", "td", "th", "option"):
                self.pieces.append((self._open[-1], " "))

    def _end(self, name: str) -> None:
        if depth := self._last(name):
            self._close(depth)
        self._part(name)

    def _close_last(self, names: set[str], within: set[str]) -> None:
        depth = self._last(*names)
        if depth > self._last(*within):
            self._close(depth)

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on and add their counts to their parents."""
        while len(self._open) > depth:
            node = self._open.pop()
            self.ends[node] = len(self.names)
            if node:
                self._depths[self.names[node]].pop()
            if node and node == self._skipping:
                self._skipping = 0
            elif node and not self._skipping:
                parent = self.parents[node]
                self.chars[parent] += self.chars[node]
                self.linked[parent] += self.linked[node]
                self.tags[parent] += self.tags[node]


def _article(page: _Page) -> list[bool]:
    """Which elements belong to the article."""
    n = len(page.names)
    density = [(page.chars[i] - page.linked[i]) / page.tags[i] for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[page.parents[i]] += density[i]
    core = max(range(n), key=lambda i: (max(sums[i], density[i] if not sums[i] else 0), -i))
    path = [core]
    while path[-1]:
        path.append(page.parents[path[-1]])
    kept = [False] * n
    for name in ("article", "main"):
        if found := [i for i in path if page.names[i] == name]:
            kept[found[-1] : page.ends[found[-1]]] = [True] * (page.ends[found[-1]] - found[-1])
            return kept
    kept[core : page.ends[core]] = [True] * (page.ends[core] - core)
    least = min(density[i] for i in path)
    around = set(path[1:])
    for i in around:
        kept[i] = True
    for i in range(1, n):
        # Beside the path: as dense as the sparsest element on it, or a heading.
        if page.parents[i] in around and i not in around and i != core and (density[i] >= least or re.fullmatch("h[1-6]", page.names[i])):
            kept[i : page.ends[i]] = [True] * (page.ends[i] - i)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, parted by an empty line.

    Character references are decoded and white space within a block becomes one
    space. Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. What only its class or id names as such a part
    stays if it holds nearly all of the page's text. A null or empty page has no text. Pages
    of any length are read whole, in time that grows with their length.
    """
    page = _Page(html or "")
    if page.labelled:
        largest = max(page.labelled, key=page.labelled.get)
        if page.labelled[largest] > MOSTLY * page.chars[0]:
            page = _Page(html, largest)
    kept = _article(page)
    blocks, current = [], []
    for node, piece in [*page.pieces, (0, None)]:
        if piece is None:
            if text := " ".join("".join(current).split()):
                blocks.append(text)
            current = []
        elif kept[node]:
            current.append(piece)
    return "\n\n".join(blocks)


def extract(html: Column) -> Column:
    """Main text of each page of a string column; never null."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    return extracted(html)
