"""Parse web pages into trees of block elements whose leaves are the visible text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and elements whose content is excluded from the text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Elements with optional end tags: (open tags they implicitly close, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
}

# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup related replies share sidebar social subscribe widget""".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python rejects integer strings with thousands of digits. Eight already exceed every code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Blocks nested deeper than this become siblings, as they do in browsers.
_MAX_DEPTH = 128


class Node:
    """A block element, or a text block (tag ``#text``) named after its parent's tag."""

    def __init__(self, tag: str, name: str = "", is_boilerplate: bool = False) -> None:
        self.tag = tag
        self.name = name
        self.is_furniture = is_boilerplate
        self.label = (tag, name)
        self.children: list[Node] = []
        self.runs: list[list[Node]] = []  # Consecutive children grouped by shape.
        self.shape = hash(self.label)
        self.tags = {tag}  # Covers the whole subtree, as do the three counts below.
        self.size = self.link_size = self.links = 0
        self.text = ""

    def close(self) -> None:
        """Aggregate the children's shapes, tags and counts once all have been added."""
        self.runs = [
            list(run) for _, run in groupby(self.children, lambda child: child.shape)
        ]
        self.shape = hash((self.label, *(run[0].shape for run in self.runs)))
        self.tags.update(*(run[0].tags for run in self.runs))
        for child in self.children:
            self.size += child.size
            self.link_size += child.link_size
            self.links += child.links

    def blocks(self) -> Iterator[Node]:
        """Yield text blocks in document order, skipping boilerplate subtrees below this node."""
        if self.tag == TEXT_TAG:
            yield self
        for child in self.children:
            if not child.is_furniture:
                yield from child.blocks()


def parse_page(html: str) -> Node:
    """Parse possibly malformed HTML into a tree, omitting elements without visible text."""
    builder = _TreeBuilder()
    # The empty comment terminates any truncated tag or comment so that it is not parsed as text.
    builder.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html) + "<!---->")
    builder.close()
    return builder.root


class _OpenElement:
    """An unclosed element and the buffer for its current text block."""

    def __init__(self, node: Node, is_read: bool = True) -> None:
        self.node, self.is_read = node, is_read
        self.pieces: list[str] = []
        self.link_size = self.links = 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            block = Node(TEXT_TAG, self.node.tag)
            block.text, block.size = text, len(text)
            block.link_size, block.links = min(self.link_size, len(text)), self.links
            self.node.children.append(block)
        self.pieces, self.link_size, self.links = [], 0, 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("#page")
        self._open = [_OpenElement(self.root)]
        self._in_link = self._link_is_new = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._open[-1].end_block()
            return
        names, words, is_hidden = (
            _parse_attributes(tag, dict(attrs)) if attrs else ([], (), False)
        )
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            self._open[-1].end_block()
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)
            )
            self._push(
                Node(tag, names[0] if names else "", is_boilerplate), not is_hidden
            )
        elif tag in _IGNORED_TAGS or is_hidden or not _ADVERT_WORDS.isdisjoint(words):
            self._push(Node(tag), is_read=False)
        elif tag == self._open[-1].node.tag:
            # Track the nested element so its end tag does not close the enclosing ignored one.
            self._push(Node(tag), is_read=False)
        elif tag == "a":
            self._in_link = self._link_is_new = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        current.pieces.append(data)
        if self._in_link and data.strip():
            current.link_size += len(data.strip())
            current.links += self._link_is_new
            self._link_is_new = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises an error on unknown ones."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_from(1)
        self._open[0].end_block()
        self.root.close()

    def _push(self, node: Node, is_read: bool) -> None:
        self._end_from(_MAX_DEPTH)
        self._open.append(_OpenElement(node, is_read))

    def _end_implied(self, tag: str) -> None:
        current_tag = self._open[-1].node.tag
        if current_tag == "p" or current_tag in HEADING_TAGS:
            self._end_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])

    def _end_nearest(
        self, tags: set[str], boundary_tags: set[str] = frozenset()
    ) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].node.tag
            if tag in tags:
                self._end_from(depth)
            if tag in tags or tag in boundary_tags:
                break

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end_block()
            if element.is_read and element.node.children:
                element.node.close()
                self._open[-1].node.children.append(element.node)


def _parse_attributes(
    tag: str, attributes: dict[str, str | None]
) -> tuple[list[str], list[str], bool]:
    """Return class/id/role names with digits removed, their lowercase words, and a hidden flag."""
    # A heading's id is derived from its text, so it says nothing about its role in the page.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = re.sub(
        r"\d+", "", " ".join(attributes.get(attr) or "" for attr in name_attrs)
    )
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)]
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return names.split(), words, bool(is_hidden)
