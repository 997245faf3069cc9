"""Parse HTML into a tree of block elements with visible text in the leaves. Accepts any input string."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

MAX_DEPTH = 100

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Prose elements, and the full set of elements that delimit a text block.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "#text p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "summary table tbody td tfoot th thead tr".split()
)

# Elements with no readable content, and void elements, which have no end tag.
IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas button select textarea".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Class, id or role tokens that identify an ad, even on inline elements.
ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Node:
    """An element with `children`, or a leaf holding the text `blocks` of consecutive siblings of the same kind.

    `names` holds its class, id and role tokens. `link_chars` counts a leaf's characters that are inside links.
    """

    tag: str
    names: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def all_blocks(self) -> list[str]:
        """Return all text blocks in this subtree in document order."""
        return [block for node in self.walk() for block in node.blocks]


def parse_page(html: str) -> Node:
    """Parse a page into a tree, decoding entities, collapsing whitespace and dropping elements without text."""
    builder = _TreeBuilder()
    # The trailing space flushes buffered text. Unterminated tags and comments are dropped, as in a browser:
    # closing the parser would reparse them from each subsequent "<", which takes quadratic time.
    builder.feed(f"{html} ")
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [Node("body")]
        self._open_tags: Counter[str] = Counter()
        self._unseen_from: int | None = None
        self._text: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_block = tag in BLOCK_TAGS or "-" in tag
        if tag == "br":
            self.handle_data(" ")
        elif self._unseen_from is None and (is_block or tag == "hr"):
            self._end_block()
        while is_block and (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_last()
        self._in_link |= tag == "a" and "href" in attributes
        labels = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        names = frozenset(map(str.lower, _NAME_PART_PATTERN.findall(labels)))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_ignored = (
            tag in IGNORED_TAGS or is_hidden or (not is_block and names & ADVERT_NAMES)
        )
        if (
            tag not in VOID_TAGS
            and tag not in ("html", "body")
            and (is_block or is_ignored or self._open_tags[tag])
        ):
            if is_ignored and self._unseen_from is None:
                self._unseen_from = len(self._open)
            self._open.append(Node(tag, names))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._close_last() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if self._unseen_from is None:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> Node:
        while len(self._open) > 1:
            self._close_last()
        self._end_block()
        return self._open[0]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self._add(
                Node(
                    "#text", blocks=[text], link_chars=min(self._link_chars, len(text))
                )
            )
        self._text, self._link_chars = [], 0

    def _close_last(self) -> str:
        if self._unseen_from is None:
            self._end_block()
            self._in_link = False
        node = self._open.pop()
        self._open_tags[node.tag] -= 1
        if self._unseen_from == len(self._open):
            self._unseen_from = None
        if len(node.children) == 1 and node.children[0].tag == "#text":
            text_node = node.children.pop()
            node.blocks, node.link_chars = text_node.blocks, text_node.link_chars
        if node.children or node.blocks:
            self._add(node)
        return node.tag

    def _add(self, node: Node) -> None:
        """Add a completed node. As in browsers, nodes beyond the depth limit attach to the deepest allowed ancestor."""
        siblings = self._open[min(len(self._open), MAX_DEPTH) - 1].children
        previous = siblings[-1] if siblings and node.tag in PROSE_TAGS else None
        if (
            previous
            and previous.blocks
            and node.blocks
            and (previous.tag, previous.names) == (node.tag, node.names)
        ):
            previous.blocks += node.blocks
            previous.link_chars += node.link_chars
        else:
            siblings.append(node)
