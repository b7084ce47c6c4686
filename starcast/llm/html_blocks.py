"""Parse HTML, including malformed markup, into a tree of block elements with text-node leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block-level elements, which delimit blocks of text.
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements, which have no content, and document structure elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Elements whose content is skipped because it is neither markup nor page text.
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?""",
    re.DOTALL | re.VERBOSE,
)
# References this long are not valid code points, and far longer ones exceed int()'s digit limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a text node if ``tag`` is None. Counts cover the node's whole subtree."""

    tag: str | None
    parent: Node | None
    attributes: str = ""
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0


class _TreeBuilder:
    """Builds a node per block element; inline elements only update their text node's counts."""

    def __init__(self, should_exclude: Callable[[str, str], bool]):
        self.nodes = [Node("body", None)]
        self._is_unwanted = should_exclude
        # Stack of open elements, as (tag, enclosing block, whether its text is excluded).
        self._open = [("body", self.nodes[0], False)]
        self._depth = Counter()
        self._run = None
        self._after_break = self._link_counted = False

    def text(self, text: str) -> None:
        _, block, excluded = self._open[-1]
        n_chars = len(text.strip())
        if excluded or not (n_chars or self._run):
            return
        if self._run is None:
            self._run = Node(None, block)
            self.nodes.append(self._run)
        self._run.pieces.append(text)
        self._run.chars += n_chars
        self._after_break &= not n_chars
        if self._depth["a"]:
            self._run.link_chars += n_chars
            self._run.links += not self._link_counted
            self._run.tags += not self._link_counted
            self._link_counted = True

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> is treated as whitespace; two in a row end the paragraph.
            self.text(" ")
            self._run, self._after_break = (
                None if self._after_break else self._run
            ), True
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._close({"p"})
            self._run = None
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or attributes.endswith("/")
            and tag not in ("a", "p")
        ):
            return
        _, block, excluded = self._open[-1]
        if tag in _BLOCK_TAGS:
            block = Node(tag, block, attributes)
            self.nodes.append(block)
        else:
            excluded = excluded or self._is_unwanted(tag, attributes)
        if tag == "a":
            if "href" not in attributes.lower():
                return
            self._link_counted = False
        self._open.append((tag, block, excluded))
        self._depth[tag] += 1

    def end(self, tag: str) -> None:
        self._close(_HEADING_TAGS if tag in _HEADING_TAGS else {tag})

    def _close(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        """Close the innermost open element in ``tags``, along with its open descendants."""
        if not any(map(self._depth.get, tags)):
            return
        index = len(self._open) - 1
        while self._open[index][0] not in tags:
            if self._open[index][0] in boundary_tags:
                return
            index -= 1
        for tag, _, _ in self._open[index:]:
            self._depth[tag] -= 1
            if tag in _BLOCK_TAGS:
                self._run = None
        del self._open[index:]


def parse_blocks(html: str, should_exclude: Callable[[str, str], bool]) -> list[Node]:
    """Parse ``html`` into nodes in document order, body first. Only text nodes have counts set.

    An inline element's text is dropped if ``should_exclude(tag, attributes)`` is true.
    """
    html = _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html)
    builder, pos = _TreeBuilder(should_exclude), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.text(unescape(html[pos : markup.start()]))
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS and not markup[3].endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
        elif tag:
            builder.start(tag, markup[3])
    builder.text(unescape(html[pos:]))
    return builder.nodes
