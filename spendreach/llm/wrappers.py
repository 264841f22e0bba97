"""Wrapper induction: learn a site's template from several pages in order to extract its articles.

The pages' DOM trees are merged into one tree of *slots* using simple tree matching (Yang,
"Identifying Syntactic Differences Between Two Programs", 1991). Text that repeats in a slot on most
pages is template text. Varying text is content, unless the slot is a menu or the markup identifies
it as boilerplate, since ads and comments also vary. The article is the subtree that contains most
of the content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate
from math import isqrt
from weakref import WeakSet

import numpy as np

from spendreach.llm.dom import HEADING_TAGS, TEXT_TAG, Node

# Minimum fraction and number of a slot's pages that must share a text for it to count as template.
_CONSTANT_SHARE, _CONSTANT_PAGES = 0.6, 2
# Thresholds are stricter inside an article, since two articles may legitimately share a paragraph.
_ARTICLE_SHARE, _ARTICLE_PAGES = 0.9, 4

# Minimum link density for a div with a link, or any slot with several, to be classified as a menu.
_MENU_LINK_DENSITY = 0.7

# Content score multiplier for a subtree that is marked up as the article or contains its headline.
_CUE_WEIGHT = 5

# Minimum rows per chunk of the matching DP table. To save memory, larger tables are checkpointed
# at chunk boundaries and recomputed during backtracking.
_STRETCH_ROWS = 256

# Body text elements, which are never treated as article containers.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
}

# One (child slot index, node run index, subtree matching) entry per matched child slot.
_Matching = tuple[tuple[int, int, "_Matching"], ...]
# The slot of a node, and the placement of each run of its children.
_Placement = tuple["Slot", tuple["_Placement", ...]]


class Slot:
    """A node in a site's template tree, with statistics aggregated across pages."""

    def __init__(self, label: tuple[str, str]) -> None:
        self.label = label
        self.children: list[Slot] = []
        self.texts: Counter[int] = Counter()  # Page count per text hash.
        self.pages = self.nodes = self.size = self.link_size = self.links = 0
        self.varying = self.constant = (
            0  # Content and template character counts for this subtree.
        )

    def is_menu(self) -> bool:
        """Return whether this slot consists mostly of links."""
        min_links = self.nodes * (1 if self.label[0] == "div" else 2)
        return (
            self.links >= min_links and self.link_size >= _MENU_LINK_DENSITY * self.size
        )

    def rotates(self) -> bool:
        """Return whether this is div text that rotates among a few values, as ads do."""
        is_repetitive = 2 * len(self.texts) <= self.texts.total()
        return (
            self.label == (TEXT_TAG, "div")
            and self.pages >= _ARTICLE_PAGES
            and is_repetitive
        )

    def is_template(self, text: str) -> bool:
        """Return whether the text appears in this slot on most pages."""
        return self.texts[hash(text)] >= max(
            _CONSTANT_PAGES, _CONSTANT_SHARE * self.pages
        )


def match_trees(slot: Slot, node: Node) -> tuple[int, _Matching]:
    """Return ``(size, matching)`` for the maximum label matching that preserves parents and order.

    Each child slot is compared only with runs that have the same label, and only once per shape.
    """
    runs_by_label: dict[tuple[str, str], dict[int, list[int]]] = (
        {}
    )  # label -> shape -> run indices
    for j, run in enumerate(node.runs):
        runs_by_label.setdefault(run[0].label, {}).setdefault(run[0].shape, []).append(
            j
        )
    child_indices = [
        i for i, child in enumerate(slot.children) if child.label in runs_by_label
    ]
    if not child_indices:
        return 1, ()
    run_groups = {
        label: list(map(np.array, by_shape.values()))
        for label, by_shape in runs_by_label.items()
    }
    match_cache: dict[tuple[int, int], tuple[int, _Matching]] = {}

    def compute_next_row(prev_row: np.ndarray, i: int) -> np.ndarray:
        child, row = slot.children[i], prev_row.copy()
        for run_indices in run_groups[child.label]:
            first_node = node.runs[run_indices[0]][0]
            if (i, first_node.shape) not in match_cache:
                match_cache[i, first_node.shape] = match_trees(child, first_node)
            row[1:][run_indices] = (
                prev_row[run_indices] + match_cache[i, first_node.shape][0]
            )
        return np.maximum.accumulate(np.maximum(row, prev_row))

    chunk_size = max(_STRETCH_ROWS, isqrt(len(child_indices)))
    chunks = [
        child_indices[start : start + chunk_size]
        for start in range(0, len(child_indices), chunk_size)
    ]
    checkpoints = [np.zeros(len(node.runs) + 1, np.int32)]
    for chunk in chunks[:-1]:
        checkpoints.append(reduce(compute_next_row, chunk, checkpoints[-1]))

    size, matching, j = 1, [], len(node.runs)
    for chunk in reversed(chunks):
        rows = list(accumulate(chunk, compute_next_row, initial=checkpoints.pop()))
        for i in reversed(chunk):
            row = rows.pop()
            if row[j] > rows[-1][j]:
                j = int(row.searchsorted(row[j])) - 1
                child_size, child_matching = match_cache[i, node.runs[j][0].shape]
                size += child_size
                matching.append((i, j, child_matching))
    return size, tuple(reversed(matching))


def _merge_into_slot(slot: Slot, node: Node, matching: _Matching) -> _Placement:
    """Merge the node into the slot, adding child slots for unmatched runs."""
    matches_by_run = {
        run_idx: (child_idx, child_matching)
        for child_idx, run_idx, child_matching in matching
    }
    children, num_consumed, placements = [], 0, []
    for run_idx, run in enumerate(node.runs):
        child_idx, child_matching = matches_by_run.get(run_idx, (None, ()))
        if child_idx is None:
            children.append(Slot(run[0].label))
        else:
            children += slot.children[num_consumed : child_idx + 1]
            num_consumed = child_idx + 1
        placements.append(_merge_into_slot(children[-1], run[0], child_matching))
    slot.children[:num_consumed] = children
    return slot, tuple(placements)


class SiteTemplate:
    """A template learned from pages of one site. Pages with identical text are counted once.

    The pages are iterated twice, one at a time, and may be reparsed on each pass. Only slots,
    counts and hashes are retained.
    """

    def __init__(self, pages: Iterable[Node]) -> None:
        self._placements: dict[int, _Placement] = {}  # Keyed by page shape.
        self._slots: dict[Node, Slot] = {}  # For the current page only.
        self._seen: WeakSet[Node] = WeakSet()
        root, first_page_by_hash = Slot(("#page", "")), {}
        for page_idx, page in enumerate(pages):
            if page.shape not in self._placements:
                self._placements[page.shape] = _merge_into_slot(
                    root, page, match_trees(root, page)[1]
                )
            self._turn_to(page)
            text_hash = hash(tuple(block.text for block in page.blocks()))
            if first_page_by_hash.setdefault(text_hash, page_idx) == page_idx:
                self._count(page)
        unique_page_indices = set(first_page_by_hash.values())
        for page_idx, page in enumerate(pages):
            if page_idx in unique_page_indices:
                self._turn_to(page)
                self._mark_menus()
                self._weigh(page)

    def extract(self, page: Node) -> list[str]:
        """Return the article's text blocks for one of the pages the template was built from."""
        self._turn_to(page)
        self._mark_menus()
        return [block.text for block in self._article_blocks(page)]

    def _turn_to(self, page: Node) -> None:
        """Map this page's nodes to their slots, releasing references to the previous page."""
        if page not in self._seen:
            self._seen.add(page)
            _unmark_page_containers(page)
        self._slots, stack = {}, [([page], self._placements[page.shape])]
        while stack:
            run, (slot, child_placements) = stack.pop()
            for node in run:
                self._slots[node] = slot
                stack += zip(node.runs, child_placements)

    def _mark_menus(self) -> None:
        for node, slot in self._slots.items():
            node.is_furniture |= (
                slot.nodes > 0 and slot.is_menu() and not _has_content_cue(node)
            )

    def _count(self, page: Node) -> None:
        slot_texts, stack = set(), [page]
        while stack:
            node = stack.pop()
            stack += node.children
            slot = self._slots[node]
            slot_texts.add((slot, hash(node.text)))
            slot.nodes += 1
            slot.size += node.size
            slot.link_size += node.link_size
            slot.links += node.links
        for slot, text_hash in slot_texts:
            slot.texts[text_hash] += 1
        for slot in {slot for slot, _ in slot_texts}:
            slot.pages += 1

    def _weigh(self, node: Node) -> tuple[int, int]:
        """Add the node's varying and constant character counts to its slot, and return them."""
        slot = self._slots[node]
        if node.tag == TEXT_TAG:
            char_counts = [
                (0, node.size) if slot.is_template(node.text) else (node.size, 0)
            ]
        else:
            char_counts = [
                self._weigh(child) for child in node.children if not child.is_furniture
            ]
        varying, constant = map(sum, zip((0, 0), *char_counts))
        slot.varying += varying
        slot.constant += constant
        return varying, constant

    def _article_blocks(self, node: Node) -> Iterator[Node]:
        """Yield the article's blocks, recursing while one container holds most of the content."""
        candidates = [child for child in node.children if not child.is_furniture]
        main = self._main_frame(node, candidates)
        if main is None:
            yield from self._without_template(node)
            return
        article_nodes = {child for child in candidates if self._continues(main, child)}
        for child in node.children:
            if child in article_nodes:
                extract_blocks = (
                    self._article_blocks
                    if len(article_nodes) == 1
                    else self._without_template
                )
                yield from extract_blocks(child)
            elif not {"article", "main"} & main.tags:
                yield from self._beside_frame(child)

    def _main_frame(self, node: Node, candidates: list[Node]) -> Node | None:
        def score_container(container: Node) -> int:
            return (self._slots[container].varying + 1) * (
                _CUE_WEIGHT if _has_content_cue(container) else 1
            )

        main = max(filter(_is_container, candidates), key=score_container, default=None)
        if main is None or node.tag == "article":
            return None
        remaining_size = self._slots[node].varying - self._slots[main].varying
        return main if score_container(main) > remaining_size else None

    def _continues(self, main: Node, sibling: Node) -> bool:
        is_same_kind = sibling.label == main.label and (
            main.name or main.tag == "section"
        )
        return bool(is_same_kind) or self._slots[sibling] is self._slots[main]

    def _beside_frame(self, sibling: Node) -> list[Node]:
        """Return headlines and paragraphs next to an article container that has no semantic tag."""
        is_prose = sibling.tag in _PROSE_TAGS and not sibling.is_furniture
        blocks = sibling.blocks() if is_prose else _find_headlines(sibling)
        return [
            block for block in blocks if not self._slots[block].is_template(block.text)
        ]

    def _without_template(self, article: Node) -> list[Node]:
        slot = self._slots[article]
        if article.tag == "#page":
            return [
                x for x in article.blocks() if not self._slots[x].is_template(x.text)
            ]
        blocks = []
        for child in article.children:
            blocks += _find_headlines(child) if child.is_furniture else child.blocks()
        if slot.constant > slot.varying:
            # Mostly identical articles are versions of one text, so their shared text is content.
            return blocks
        page_threshold = max(_ARTICLE_PAGES, _ARTICLE_SHARE * slot.pages)
        varying_blocks = [
            block
            for block in blocks
            if self._slots[block].texts[hash(block.text)] < page_threshold
        ]
        rotating_slots = {
            slot for slot in set(map(self._slots.get, varying_blocks)) if slot.rotates()
        }
        content_blocks = [
            block
            for block in varying_blocks
            if self._slots[block] not in rotating_slots
        ]
        # If most of the text appears to rotate, it is a republished article rather than an ad.
        return (
            content_blocks
            if 2 * _size(content_blocks) > _size(varying_blocks)
            else varying_blocks
        )


def _size(blocks: list[Node]) -> int:
    return sum(block.size for block in blocks)


def _has_content_cue(node: Node) -> bool:
    return not node.tags.isdisjoint(("article", "main", "h1"))


def _is_container(node: Node) -> bool:
    has_blocks = any(run[0].tag != TEXT_TAG for run in node.runs)
    return node.tag in ("article", "main") or (
        has_blocks and node.tag not in _PROSE_TAGS
    )


def _find_headlines(node: Node) -> list[Node]:
    if node.tag == "h1":
        return list(node.blocks())
    return [
        block
        for child in node.children
        if "h1" in child.tags
        for block in _find_headlines(child)
    ]


def _unmark_page_containers(page: Node) -> None:
    """Clear the boilerplate flag on whole-page containers, such as a form or ``has-sidebar`` div."""

    def count_prose_chars(node: Node) -> int:
        return sum(block.size - block.link_size for block in node.blocks())

    outside_chars = count_prose_chars(page)
    stack = [page]
    while stack:
        for child in filter(_has_content_cue, stack.pop().children):
            if child.is_furniture and child.tag in (
                "form",
                "div",
                "section",
                "main",
                "article",
            ):
                has_main_or_h1 = not child.tags.isdisjoint(("main", "h1"))
                child.is_furniture = not (
                    count_prose_chars(child) > outside_chars
                    and (has_main_or_h1 or not outside_chars)
                )
            if not child.is_furniture:
                stack.append(child)
