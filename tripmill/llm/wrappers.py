"""Wrapper induction: infer a site's template by aligning its DOM trees with simple tree matching (Yang, 1991).

Aligned nodes share a slot. Text that appears in a slot on nearly every page is template text. The main content is
the region whose slots hold most of the varying text, excluding anything the markup identifies as boilerplate,
since adverts and menus also vary between pages.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import accumulate, islice
from math import isqrt

import numpy as np

from tripmill.llm.dom import ADVERT_NAMES, HEADING_TAGS, PROSE_TAGS, Node

CONSTANT_SHARE = 0.9
MIN_WITNESSES = 3

# Articles often share a line by chance, so plain paragraphs in an <article> need more pages to count as template.
MIN_WITNESSES_IN_ARTICLE = 8

# Minimum fraction of the varying text for a region to be the main content. Lower if the region has the title.
MAIN_SHARE = 0.6
TITLED_SHARE = 0.25
MENU_LINK_SHARE = 0.8

# Up to this many child pairs, a plain loop is faster than the vectorised version. Both find the same matching.
FEW_PAIRS = 1024

# Tags, and class, id or role keywords, that mark an element as boilerplate.
FURNITURE_TAGS = frozenset("nav aside header footer form menu dialog".split())
FURNITURE_NAMES = ADVERT_NAMES | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search "
    "header banner masthead topbar footer contentinfo copyright sidebar complementary widget related recommended "
    "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login share sharing social "
    "comment comments reply replies respond discussion".split()
)

Matching = list[tuple["Slot", Node, "Matching"]]


@dataclass(eq=False)
class Slot:
    """A template tree node. `pages` counts the distinct pages that fill it, and `texts` counts pages per text."""

    tag: str
    names: frozenset[str]
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    nodes: int = 0
    varying_chars: int = 0


def extract_articles(pages: Sequence[Node]) -> list[list[str]]:
    """Extract the main text blocks from each page of a single site. The trees are pruned in place.

    Duplicate pages are counted once, so their article is not mistaken for template text. A single page has no
    constant text, so extraction relies on its markup and text distribution.
    """
    template = _SiteTemplate()
    for page in pages:
        template.learn(page)
    for page in pages:
        template.prune(page)
    return [template.main_region(page).all_blocks() for page in pages]


def match_trees(slot: Slot, node: Node) -> tuple[int, Matching]:
    """Return the size of the maximum order-preserving matching between two trees, and the matched child pairs.

    A leaf whose text was already seen in the slot counts twice, so an optional sibling cannot misalign it.
    """
    if slot.tag != node.tag or (
        slot.names != node.names and slot.names.isdisjoint(node.names)
    ):
        return 0, []
    if not (slot.children and node.children):
        return 1 + (bool(node.blocks) and node.blocks[0] in slot.texts), []
    if len(slot.children) * len(node.children) > FEW_PAIRS:
        return _match_wide_trees(slot, node)
    row: list[tuple[int, Matching]] = [(0, [])] * (len(node.children) + 1)
    for child_slot in slot.children:
        prev_row, row = row, [(0, [])]
        for child, diagonal, up in zip(node.children, prev_row, prev_row[1:]):
            size, submatching = match_trees(child_slot, child)
            best_skip = up if up[0] >= row[-1][0] else row[-1]
            should_pair = diagonal[0] + size > best_skip[0]
            row.append(
                (diagonal[0] + size, [*diagonal[1], (child_slot, child, submatching)])
                if should_pair
                else best_skip
            )
    return row[-1][0] + 1, row[-1][1]


def _match_wide_trees(slot: Slot, node: Node) -> tuple[int, Matching]:
    """Run a vectorised `match_trees` on matching roots, with one array per row of the dynamic programming table.

    The full table may not fit in memory, so a few rows are checkpointed and the rest recomputed during traceback.
    """
    level = _Level([node])
    stride = isqrt(len(slot.children))
    checkpoints = list(
        islice(
            accumulate(slot.children, level.next_row, initial=level.start),
            0,
            len(slot.children),
            stride,
        )
    )
    total, matching, end = 1, [], len(node.children)
    for chunk_start in reversed(range(0, len(slot.children), stride)):
        slots = slot.children[chunk_start : chunk_start + stride]
        rows = list(accumulate(slots, level.next_row, initial=checkpoints.pop()))
        for child_slot in reversed(slots):
            row = rows.pop()
            if row[end] > rows[-1][end]:
                end = row.searchsorted(row[end]) - 1
                size, submatching = match_trees(child_slot, node.children[end])
                total += size
                matching.append((child_slot, node.children[end], submatching))
    return total, matching[::-1]


class _Level:
    """The flattened children of `parents`, for matching a slot against all of them at once.

    Each parent's children follow a blank sentinel node. Each parent's segment of a row starts from a much larger
    base value than the previous segment, so a single cumulative maximum works for all parents.
    """

    def __init__(self, parents: Sequence[Node]) -> None:
        widths = [1 + len(parent.children) for parent in parents]
        self.start = np.repeat(np.arange(len(parents)) << 32, widths)
        self._lasts = np.cumsum(widths) - 1
        self._nodes = [
            node for parent in parents for node in (Node(""), *parent.children)
        ]
        self._with_label = _places(map(_match_keys, self._nodes))
        self._with_text = _places(node.blocks[:1] for node in self._nodes)
        self._with_children = np.flatnonzero(
            [bool(node.children) for node in self._nodes]
        )

    def next_row(self, prev_row: np.ndarray, slot: Slot) -> np.ndarray:
        """Compute the table row for `slot` from `prev_row`: the maximum matching size up to each child."""
        row = self._sizes(slot)
        row[1:] += prev_row[:-1]
        return np.maximum.accumulate(np.maximum(row, prev_row, out=row), out=row)

    @cached_property
    def _below(self) -> "_Level":
        return _Level([self._nodes[index] for index in self._with_children])

    def _sizes(self, slot: Slot) -> np.ndarray:
        """Compute the `match_trees` size for `slot` against each node."""
        sizes = np.zeros_like(self.start)
        for label in self._with_label.keys() & _match_keys(slot):
            sizes[self._with_label[label]] = 1
        for text in self._with_text.keys() & slot.texts.keys():
            sizes[self._with_text[text]] *= 2
        if slot.children and sizes[self._with_children].any():
            child_level = self._below
            child_sizes = (
                reduce(child_level.next_row, slot.children, child_level.start)
                - child_level.start
            )
            sizes[self._with_children] *= 1 + child_sizes[child_level._lasts]
        return sizes


class _SiteTemplate:
    def __init__(self) -> None:
        self._root = Slot("body", frozenset())
        self._slots: dict[Node, Slot] = {}
        self._furniture: set[Node] = set()
        self._witnesses: set[tuple[str, ...]] = set()

    def learn(self, page: Node) -> None:
        """Align a page with the template and count its texts, unless it duplicates a page already counted."""
        self._absorb(self._root, page, match_trees(self._root, page)[1])
        dedup_key = tuple(self._mark_furniture(page, _count_chars(page)))
        if dedup_key not in self._witnesses:
            self._witnesses.add(dedup_key)
            for node in page.walk():
                self._slots[node].pages += 1
                self._slots[node].texts.update(set(node.blocks))

    def prune(self, node: Node, in_article: bool = False) -> int:
        """Remove template text, boilerplate and menus. Returns the character count left outside links and headings."""
        slot = self._slots[node]
        is_plain_prose = in_article and node.tag in PROSE_TAGS and not node.names
        template_threshold = max(
            MIN_WITNESSES_IN_ARTICLE if is_plain_prose else MIN_WITNESSES,
            CONSTANT_SHARE * slot.pages,
        )
        node.blocks = [
            block for block in node.blocks if slot.texts[block] < template_threshold
        ]
        n_chars = (
            0
            if node.tag in HEADING_TAGS
            else max(0, sum(map(len, node.blocks)) - node.link_chars)
        )
        children = [
            child
            for child in node.children
            if child not in self._furniture and not _is_menu(child)
        ]
        n_chars += sum(
            self.prune(child, in_article or node.tag == "article") for child in children
        )
        node.children = [child for child in children if child.children or child.blocks]
        slot.nodes += 1
        slot.varying_chars += n_chars
        return n_chars

    def main_region(self, node: Node) -> Node:
        """Find the main content node by descending a pruned tree while one child holds the article across pages."""
        while node.tag != "article" and (child := self._main_child(node)):
            node = child
        return node

    def _main_child(self, node: Node) -> Node | None:
        weights = {
            child: self._slots[child].varying_chars / self._slots[child].nodes
            for child in node.children
        }
        total_weight = sum(weights.values())
        content_tags = {
            child: {descendant.tag for descendant in child.walk()} & {"h1", "article"}
            for child in node.children
        }
        regions = sorted(
            (child for child in node.children if child.tag not in PROSE_TAGS),
            key=weights.get,
            reverse=True,
        )
        label_counts = Counter(
            (child.tag, child.names)
            for child in regions
            if child.names or child.tag == "section"
        )
        for child in regions:
            is_repeated = (
                child.tag != "article" and label_counts[child.tag, child.names] > 1
            )
            is_titled = (
                content_tags[child]
                and child.tag != "header"
                and weights[child] >= TITLED_SHARE * total_weight
            )
            if len(content_tags[child]) == 2 or (is_titled and not is_repeated):
                return child
        if (
            not regions
            or any(content_tags.values())
            or label_counts[regions[0].tag, regions[0].names] > 1
        ):
            return None
        has_own_prose = any(
            child.tag == "p" or child.tag in HEADING_TAGS for child in node.children
        )
        return (
            regions[0]
            if weights[regions[0]] >= MAIN_SHARE * total_weight and not has_own_prose
            else None
        )

    def _absorb(self, slot: Slot, node: Node, matching: Matching) -> None:
        """Assign each node to its matched slot, or insert a new slot after that of its previous sibling."""
        self._slots[node] = slot
        matches_by_child = {
            child: (child_slot, submatching)
            for child_slot, child, submatching in matching
        }
        insert_index = 0
        for child in node.children:
            child_slot, submatching = matches_by_child.get(child) or (
                Slot(child.tag, child.names),
                [],
            )
            if child not in matches_by_child:
                slot.children.insert(insert_index, child_slot)
            insert_index = slot.children.index(child_slot, insert_index) + 1
            self._absorb(child_slot, child, submatching)

    def _mark_furniture(
        self, node: Node, page_chars: int, in_article: bool = False
    ) -> list[str]:
        """Mark the boilerplate descendants of `node` and return the remaining text blocks."""
        blocks = list(node.blocks)
        for child in node.children:
            if _is_boilerplate(child, page_chars, in_article):
                self._furniture.add(child)
            else:
                blocks += self._mark_furniture(
                    child, page_chars, in_article or child.tag in ("article", "main")
                )
        return blocks


def _match_keys(tree: Slot | Node) -> list[tuple[str, str | None]]:
    """Return the (tag, name) match keys. A slot and a node match if they share at least one."""
    return [(tree.tag, name) for name in tree.names or [None]]


def _places(keys_by_index: Iterable[Iterable[Hashable]]) -> dict[Hashable, np.ndarray]:
    indices_by_key = defaultdict(list)
    for index, keys in enumerate(keys_by_index):
        for key in keys:
            indices_by_key[key].append(index)
    return {key: np.array(indices) for key, indices in indices_by_key.items()}


def _count_chars(node: Node) -> int:
    return sum(map(len, node.all_blocks()))


def _is_boilerplate(node: Node, page_chars: int, in_article: bool) -> bool:
    """Check for boilerplate markup, exempting article containers (e.g. `class="with-sidebar"`) and article headers."""
    markers = (FURNITURE_TAGS & {node.tag}) | (FURNITURE_NAMES & node.names)
    if not markers:
        return False
    tags = {descendant.tag for descendant in node.walk()}
    wraps_article = (
        "main" in tags
        or {"h1", "article"} <= tags
        or ("h1" in tags and 2 * _count_chars(node) > page_chars)
    )
    return not (
        wraps_article
        or (in_article and markers == {"header"} and not tags.isdisjoint(HEADING_TAGS))
    )


def _is_menu(node: Node) -> bool:
    """Detect menus by link density. Paragraphs and headings count as text even if they are links."""
    if node.tag == "p" or node.tag in HEADING_TAGS:
        return False
    link_chars = sum(
        descendant.link_chars for descendant in node.walk() if descendant.tag != "h1"
    )
    return (
        link_chars > 0
        and link_chars >= MENU_LINK_SHARE * _count_chars(node)
        and all(descendant.tag != "p" for descendant in node.walk())
    )
