"""Pages as small trees of blocks, with the measures by which blocks are judged."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as part of a page.  A head has no text outside these, and its end tag may be missing.
HIDDEN_TAGS = frozenset("noframes noscript script select style svg template textarea title".split())
#: Of these, the ones that reach to the end of the page if their end tag is missing; others then hide nothing.
ENDLESS_TAGS = frozenset("script style textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag on the left ends an open element on the right, if none of the limits lies between.
_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_LIMITS = frozenset("ul ol dl table".split())

_TAG_GROUPS = (
    ("article", "main"),
    ("p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "figure", "figcaption"),
    ("div", "section"),
    ("ul", "ol", "li", "dl", "dt", "dd"),
    ("nav",),
    ("header",),
    ("footer", "address"),
    ("aside",),
    ("form", "fieldset", "dialog"),
)
_RIGHTS = re.compile(r"©|\bcopyright\b|all rights reserved", re.IGNORECASE)
_GROUP_OF = {tag: k for k, group in enumerate(_TAG_GROUPS) for tag in group}
FEATURES = 24 + len(_TAG_GROUPS)
_SUMS = ("chars", "linked", "stops", "rights", "inner")


class Block:
    """One block element: its place in the tree and what its own inline text amounts to."""

    __slots__ = ("tag", "parent", "depth", "names", "before", "children", "parts", *_SUMS)

    def __init__(self, tag: str, parent: Block | None, names: frozenset[str] = frozenset(), before: int = 0):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.names, self.before = names, before
        self.children: list[Block] = []
        self.parts: list[str | Block] = []
        self.chars = self.linked = self.stops = self.rights = 0
        self.inner = 1
        if parent:
            parent.children.append(self)
            parent.parts.append(self)


class PageTree(HTMLParser):
    """Builds the blocks of a page; forgives missing and stray end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Block("html", None)
        self.block, self.links, self.seen = self.root, 0, 0
        self.hidden: str | None = None
        self.nested = 0
        self.ends = Counter(t.lower() for t in re.findall(r"</(\w+)", html))
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            self.nested += tag == self.hidden and self.ends[tag] > self.nested
        elif tag in HIDDEN_TAGS:
            if tag in ENDLESS_TAGS or self.ends[tag]:
                self.hidden, self.nested = tag, 1
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.block.parts.append(" ")
        elif tag in BLOCK_TAGS and tag != "html":
            self._end_open("p", ("p",), BLOCK_TAGS - {"p"})
            if tag in _ENDS:
                self._end_open(tag, _ENDS[tag], _LIMITS)
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "aria-label"))
            block = Block(tag, self.block, frozenset(re.findall(r"[^\W\d_]+", named.lower())), self.seen)
            if tag not in VOID_TAGS:
                self.block, self.links = block, 0

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN_TAGS:
            self.handle_starttag(tag, attrs)

    def _end_open(self, tag: str, ended: tuple[str, ...], limits: frozenset[str]) -> None:
        at = self.block
        while at.parent and at.tag not in ended and at.tag not in limits:
            at = at.parent
        if at.parent and at.tag in ended:
            self.block = at.parent
            if tag == "tr" and at.tag != "tr":
                self._end_open(tag, ("tr",), limits)

    def handle_endtag(self, tag):
        self.ends[tag] -= 1
        if self.hidden:
            self.nested -= tag == self.hidden
            if not self.nested:
                self.hidden = None
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCK_TAGS and tag not in ("html", "body"):
            at = self.block
            while at.parent and at.tag != tag:
                at = at.parent
            if at.parent:
                self.block, self.links = at.parent, 0

    def handle_data(self, data):
        if not self.hidden:
            block, size = self.block, len(data.strip())
            block.parts.append(data)
            block.chars += size
            block.linked += size if self.links else 0
            block.stops += data.count(".") + data.count(",")
            block.rights += len(_RIGHTS.findall(data))
            self.seen += size


def blocks_of(root: Block) -> list[Block]:
    """All blocks, parents before children, with the measures of each one's whole subtree."""
    found, todo = [], [root]
    while todo:
        block = todo.pop()
        found.append(block)
        todo.extend(reversed(block.children))
    for block in reversed(found):
        if block.parent:
            for name in _SUMS:
                setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
    return found


def features_of(blocks: list[Block], evidence: dict[str, float]) -> list[list[float]]:
    """Measures of each block: text, links, place among its siblings, tag, and names of itself and above.

    ``evidence`` says how much a name speaks for main text; names that it lacks say nothing.
    """
    above: dict[int, tuple[float, ...]] = {}
    total, rows = max(1, blocks[0].chars), []
    largest = {id(b): max(c.chars for c in b.children) for b in blocks if b.children}
    alike = Counter((id(b.parent), b.tag, b.names) for b in blocks)
    for block in blocks:
        parent = block.parent
        known = [evidence[n] for n in block.names if n in evidence]
        low, high, named = min(known, default=0.0), max(known, default=0.0), sum(known, 0.0)
        group = _GROUP_OF.get(block.tag, -1)
        path = above[id(parent)] if parent else (0.0, 0.0, 0.0, 0.0, 0.0, 1.0)
        among = math.log1p(alike[id(parent), block.tag, block.names])
        size = block.chars / max(1, largest[id(parent)]) if parent else 1.0
        above[id(block)] = (
            min(path[0], named),
            max(path[1], named),
            max(path[2], float(group == 0)),
            max(path[3], float(group >= 4)),
            max(path[4], among),
            min(path[5], size),
        )
        siblings = parent.children if parent else [block]
        row = [
            float(block.depth),
            math.log1p(block.chars),
            block.linked / max(1, block.chars),
            10 * block.stops / max(10, block.chars),
            math.log1p(block.chars / block.inner),
            math.log1p(len(block.children)),
            block.chars / total,
            block.chars / max(1, parent.chars) if parent else 1.0,
            size,
            block.before / total,
            math.log1p(len(siblings)),
            among,
            float(block is siblings[0]),
            float(block is siblings[-1]),
            100 * block.rights / max(100, block.chars),
            low,
            high,
            named,
            *path,
        ]
        rows.append(row + [float(group == k) for k in range(len(_TAG_GROUPS))])
    return rows


def kept_text(root: Block, kept: set[int]) -> str:
    """Text of the kept blocks in page order, one line each, white space inside as single blanks."""
    lines, current = [], []

    def end() -> None:
        if line := " ".join("".join(current).split()):
            lines.append(line)
        current.clear()

    todo: list = [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            current.append(part)
        elif part is None:
            end()
        elif id(part) in kept:
            end()
            todo.append(None)
            todo.extend(reversed(part.parts))
        else:
            end()
    end()
    return "\n".join(lines)
