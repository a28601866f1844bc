"""Trees of block elements of web pages, and their alignment by simple tree matching."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Generator
from dataclasses import dataclass, field

# Elements that end the block of text before them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SKIPPED = frozenset("script style noscript template svg iframe object select textarea button title".split())
# Elements that end where the next of the same group starts.
SIBLINGS = {t: g for g in (("li",), ("dt", "dd"), ("tr",), ("td", "th")) for t in g}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("html body div article main section table tbody tr td center".split())
SIDE_ELEMENTS = frozenset("nav header footer aside form menu dialog".split())
# Elements that hold the main text, whatever their names say.
MAIN_ELEMENTS = frozenset("html body main article".split())
# Parts of a page: a form around them holds the page, not input fields.
PAGE_PARTS = frozenset("main article h1 nav header footer".split())
# Whole names only: "has-sidebar" or "comments-open" describe what an element holds, not what it is.
SIDE_NAMES = re.compile(
    r"(?:site[_-]|global[_-])?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|newsletter|subscribe|sidebar|menu"
    r"|nav\w*|breadcrumbs?|footer|header|comments?|replies|related|share|social|popup|modal)",
    re.IGNORECASE,
)
TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

DIGITS = re.compile(r"\d+")


@dataclass(slots=True)
class Node:
    """A block element: tag with its names, whether it stands beside the main text, its own text and its children.

    ``inside`` marks elements within an article; trees of equal labels and form have one ``shape``.
    """

    label: str
    tag: str
    side: bool
    number: int
    inside: bool = False
    shape: int = 0
    texts: list[str] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)


@functools.lru_cache(10_000)
def _beside(tag: str, names: str, inside: bool) -> bool:
    """Whether an element stands beside the main text; ``inside`` an article a header holds its headline."""
    if tag in MAIN_ELEMENTS:
        return False
    kinds = [n.lower() for n in names.split() if SIDE_NAMES.fullmatch(n)] + [tag] * (tag in SIDE_ELEMENTS)
    return any(not (inside and k == "header") for k in kinds)


def _end_of(tag: str, page: str, at: int) -> int:
    """Where a skipped element ends whose content starts at ``at``.

    Its content is not read as tags. Script and style without an end tag reach to
    the end of the page; of other elements without one only the start tag is skipped.
    """
    end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, at)
    if end:
        return end.end()
    return len(page) if tag in ("script", "style") else at


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The page's root and its blocks of text in page order, each with the element that holds it.

    Elements that were never closed end with the element around them.
    """
    root = Node("", "", False, 0)
    stack, blocks, words = [root], [], []
    nodes, at = [root], 0
    opened: Counter = Counter()
    last = page.rfind(">") + 1
    # A tag that the end of the page cuts off is no text.
    if cut := CUT_OFF.search(page, last):
        page = page[: cut.start()]

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            stack[-1].texts.append(text)
            blocks.append((stack[-1], text))

    def leave() -> str:
        tag = stack.pop().tag
        opened[tag] -= 1
        return tag

    while m := TAG.search(page, at, last):
        words.append(page[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in SKIPPED:
            if not m[1] and not m[3].endswith("/"):
                at = _end_of(tag, page, at)
            continue
        if tag == "br":
            words.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        if m[1]:
            if opened[tag]:
                while leave() != tag:
                    pass
            continue
        if stack[-1].tag in PARAGRAPHS:
            leave()
        if tag in SIBLINGS and SIBLINGS[tag] == SIBLINGS.get(stack[-1].tag):
            leave()
        names = " ".join(filter(None, (x for n in NAMES.findall(m[3]) for x in n))) if m[3] else ""
        inside = stack[-1].inside
        if tag in PAGE_PARTS and opened["form"]:
            for around in stack:
                around.side = around.side and around.tag != "form"
        # Names of single pages, such as "post-17", and states of the main elements do not tell elements apart.
        label = tag if tag in MAIN_ELEMENTS else f"{tag} {DIGITS.sub('', names)}"
        node = Node(label, tag, _beside(tag, names, inside), len(nodes), inside or tag in ("main", "article"))
        nodes.append(node)
        stack[-1].children.append(node)
        if tag != "hr":
            stack.append(node)
            opened[tag] += 1
    words.append(page[at:])
    close()
    for node in reversed(nodes):
        node.shape = hash((node.label, *(c.shape for c in node.children)))
    return root, blocks


def _shape_pairs(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """All nodes of two trees of one shape, side by side."""
    pairs, todo = [], [(a, b)]
    while todo:
        x, y = todo.pop()
        pairs.append((x, y))
        todo += zip(x.children, y.children)
    return pairs


def _steps(a: Node, b: Node) -> Generator[tuple[Node, Node], list, list]:
    """Alignment of two trees: yields the pairs of inner trees whose alignment it needs, returns its pairs of nodes."""
    pairs = [(a, b)]
    left, right = a.children, b.children
    # Trees of one shape match as a whole, which no other match of either can exceed.
    start, end = 0, 0
    shorter = min(len(left), len(right))
    while start < shorter and left[start].shape == right[start].shape:
        pairs += _shape_pairs(left[start], right[start])
        start += 1
    while end < shorter - start and left[-1 - end].shape == right[-1 - end].shape:
        pairs += _shape_pairs(left[-1 - end], right[-1 - end])
        end += 1
    left, right = left[start : len(left) - end], right[start : len(right) - end]
    table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    matches = {}
    for i, x in enumerate(left):
        row, above = table[i + 1], table[i]
        for j, y in enumerate(right):
            best = max(row[j], above[j + 1])
            if x.label == y.label:
                found = (yield x, y) if x.children and y.children else [(x, y)]
                if above[j] + len(found) > best:
                    best = above[j] + len(found)
                    matches[i, j] = found
            row[j + 1] = best
    i, j = len(left), len(right)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += matches[i, j]
    return pairs


def align(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the pairs of the largest mapping that keeps labels, order and parents.

    Trees may be nested to any depth.
    """
    stack, found = [_steps(a, b)], None
    while stack:
        try:
            inner = stack[-1].send(found)
        except StopIteration as finished:
            stack.pop()
            found = finished.value
        else:
            stack.append(_steps(*inner))
            found = None
    return found
