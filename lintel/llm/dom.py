"""Parse HTML into a tree of block elements and text blocks, and extract features for each node.

Parsing is lenient, as in a browser: missing end tags are implied and unmatched ones are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

TEXT = "#text"

# HTML tags grouped by their role in page layout.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|object|video|audio"
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords found in class, id and role attributes. The weight of each group is learned in training.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo rail related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_MAX_DEPTH = 200
_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_SKIPPED_TAGS_PATTERN})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+>?
    | ([^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element or a text block. ``chars`` and ``link_chars`` are totals over its subtree."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    largest_child: int = 0
    after_title: bool = False
    has_title: bool = False
    has_field: bool = False


def parse_html(page: str) -> list[Node]:
    """Parse a page into a list of nodes in document order, starting with a synthetic root."""
    builder = _TreeBuilder()
    for _, closing, tag, attributes, text in _TOKEN_PATTERN.findall(page):
        if text:
            builder.add_text(text)
        elif closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.end_block()
    nodes = builder.nodes
    for previous, node in pairwise(nodes):
        node.after_title = previous.after_title or previous.has_title
    for node in nodes[:0:-1]:
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.largest_child = max(parent.largest_child, node.chars)
        parent.has_title |= node.has_title
        parent.has_field |= node.has_field
    return nodes


def get_node_signature(node: Node, parent: Node, root: Node) -> tuple:
    """Return a bucketed signature for a node that contains text. Many nodes share a signature."""
    non_link_chars = node.chars - node.link_chars
    return (
        node.tag,
        parent.tag,
        node.names,
        min(node.chars.bit_length() // 2, 6),
        -(-4 * node.link_chars // node.chars),
        4 * non_link_chars // max(root.chars - root.link_chars, 1),
        3 * node.chars // parent.chars,
        min(node.blocks.bit_length(), 4),
        node.has_title,
        node.has_field,
        node.chars == parent.largest_child,
        node.after_title,
    )


def features(description: tuple) -> list[str]:
    """Return the names of the active features for a node signature."""
    (
        tag,
        parent,
        names,
        length,
        link_density,
        page_share,
        parent_share,
        blocks,
        *flags,
    ) = description
    has_title, has_field, is_largest, after_title = flags
    cue = (
        bool(names & BOILERPLATE_WORDS),
        bool(names & CONTENT_WORDS),
        "hidden" in names,
    )
    kind = "text" if tag == TEXT else "element"
    return [
        f"tag {tag}",
        f"{kind} in {parent}",
        f"cue {cue}",
        f"{tag} cue {cue}",
        f"{kind} length {length}",
        f"{kind} links {link_density}",
        f"{tag} links {link_density}",
        f"{kind} page share {page_share}",
        f"{kind} parent share {parent_share}",
        f"{tag} blocks {blocks}",
        f"title {has_title} blocks {blocks}",
        f"field {has_field}",
        f"{kind} largest {is_largest} page share {page_share}",
        f"{kind} title {has_title} after one {after_title}",
        f"length {length} blocks {blocks}",
        *(f"name {name}" for name in sorted(names)),
    ]


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("#root", -1, 0)]
        self.path = [0]
        self.open_tags: Counter[str] = Counter()
        self.pending: list[str] = []
        self.in_link = False
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        text = (
            html.unescape(text)
            if "&#" not in text
            else _unescape_character_references(text)
        )
        self.pending.append(text)
        if self.in_link:
            self.link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in _VOID_TAGS:
            self.nodes[self.path[-1]].has_field |= tag == "input"
            if tag in ("br", "hr"):
                self.pending.append(" ")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, set()) | (
                {"p"} if tag not in ("button", "label") else set()
            )
            while self.nodes[self.path[-1]].tag in tags_to_close:
                self._pop()
            self._push(
                tag,
                _extract_attribute_words(attributes) if tag != "body" else frozenset(),
            )
        elif tag != "html" and (names := _extract_attribute_words(attributes)) & (
            BOILERPLATE_WORDS | {"hidden"}
        ):
            self.end_block()
            self._push(tag, names)

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            self.end_block()
            self.in_link = False
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            sizes = len(text), min(self.link_chars, len(text)), 1
            self.nodes.append(
                Node(TEXT, self.path[-1], len(self.path), frozenset(), text, *sizes)
            )
        self.pending, self.link_chars = [], 0

    def _push(self, tag: str, names: frozenset[str]) -> None:
        if len(self.path) >= _MAX_DEPTH:
            self._pop()
        self.nodes.append(
            Node(tag, self.path[-1], len(self.path), names, has_title=tag == "h1")
        )
        self.path.append(len(self.nodes) - 1)
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.nodes[self.path.pop()].tag
        self.open_tags[tag] -= 1
        return tag


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    """Return the words in class, id, role and itemprop, plus ``hidden`` for a hidden element."""
    words = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words += _NAME_WORD_PATTERN.findall(value)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            words.append("hidden")
    return frozenset(map(str.lower, words))


def _unescape_character_references(text: str) -> str:
    """Decode character references, including decimal ones that exceed Python's int digit limit."""
    return html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
