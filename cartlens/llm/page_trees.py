"""A lenient HTML parser that builds a compact tree of block elements and their text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import islice, zip_longest
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
GROUPING_TAGS = frozenset("section blockquote ul ol dl figure details hgroup".split())
_GENERIC_CONTAINER_TAGS = frozenset("div td th table center".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu fieldset".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | GROUPING_TAGS
    | _GENERIC_CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("article main header tr".split())
)
_BOUNDARY_TAGS = _BLOCK_TAGS | {"br", "hr"}
_IGNORED_TAGS = frozenset(
    "button select svg canvas object video audio template".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
}
_CLOSED_BY |= {
    "th": _CLOSED_BY["td"],
    "p": _BLOCK_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Keywords in a class, id or role attribute that indicate non-article content.
_ADVERT_WORDS = re.compile(r"ads?|advert\w*|adsbygoogle|sponsor\w*|promo\w*")
_BOILERPLATE_WORDS = re.compile(
    rf"{_ADVERT_WORDS.pattern}|alert|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|"
    r"cookies?|discussion|disqus|foot|footer|gdpr|menu|menubar|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pagination|popup|related|replies|reply|share|sharing|sidebar|signup|social|subscribe|toolbar"
)
_HEADER_WORDS = re.compile(r"header|masthead")
# Modifier names that describe an element's contents or state rather than its role.
_STATE_NAME = re.compile(
    r"(has|with|no|tag|category)[-_].*|.*[-_](open|closed|enabled|disabled|free)",
    re.IGNORECASE,
)
# Ambiguous names used both for sidebars and for layout wrappers around an article and its sidebar.
_LAYOUT_NAME = re.compile(r"(content|layout|main|page)[-_].*sidebar.*", re.IGNORECASE)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAYBE_HIDDEN = re.compile(r"hidden|none|class|id\s*=", re.IGNORECASE)

# Past these limits, elements may be merged into a parent or sibling node, which bounds the cost of
# tree alignment. Merging preserves all text and roles.
_MAX_DEPTH = 60
_MAX_CHILDREN = 40

# Roles inferred from markup. DOUBTFUL is treated as boilerplate (FURNITURE) unless the page has no other article.
CONTENT, HEADER, DOUBTFUL, FURNITURE, HIDDEN = range(5)


class Shape(NamedTuple):
    """The structure of a subtree, without its text."""

    label: tuple
    children: tuple[Shape, ...] = ()


class Block(NamedTuple):
    """A text span between two block boundaries."""

    place: int
    text: str
    link_chars: int


class Node:
    """A tree node that merges sibling elements with the same ``label``. Unnamed generic containers stay separate."""

    __slots__ = (
        "tag",
        "role",
        "label",
        "parent",
        "depth",
        "children",
        "blocks",
        "elements",
        "shape",
        "slot",
    )

    def __init__(self, tag: str, name: str, role: int, parent: Node | None) -> None:
        self.tag = tag
        self.role = role
        self.label = (tag, name, role)
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Node] = []
        self.blocks: list[Block] = []
        self.elements = 1

    def child(self, tag: str, name: str, role: int) -> Node:
        """Get or create the node for a new child element.

        Past ``_MAX_DEPTH``, each (tag, role) pair appears at most once per path. A duplicate content
        element is merged into its parent; any other duplicate is added under the matching ancestor's parent.
        """
        if self.depth > _MAX_DEPTH:
            for ancestor in islice(self.ancestors(), self.depth - _MAX_DEPTH):
                if (ancestor.tag, ancestor.role) == (tag, role):
                    return (
                        self
                        if role == CONTENT
                        else ancestor.parent.child(tag, name, role)
                    )
        at_child_limit = len(self.children) >= _MAX_CHILDREN
        label = (tag, "" if at_child_limit else name, role)
        if at_child_limit or name or tag not in _GENERIC_CONTAINER_TAGS:
            for child in self.children:
                if child.label == label:
                    child.elements += 1
                    return child
        self.children.append(Node(*label, self))
        return self.children[-1]

    def descendants(self) -> list[Node]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def ancestors(self) -> Iterator[Node]:
        """Yield this node and its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent


def _tokenize_names(names: list[str]) -> list[str]:
    """Split an element's names into words, skipping modifiers. A camelCase name also contributes its first word."""
    joined_names = " ".join(name for name in names if not _STATE_NAME.fullmatch(name))
    return re.findall("[a-z]+", joined_names.lower()) + re.findall(
        r"(?<!\S)[a-z]+(?=[A-Z][a-z]{2})", joined_names
    )


@lru_cache(maxsize=4_096)
def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's name (first class or id, without serial numbers) and the role inferred from its markup."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are just anchor slugs derived from the heading text.
    element_id = "" if tag in HEADING_TAGS else attrs.get("id", "")
    names = f"{attrs.get('class', '')} {element_id} {attrs.get('role', '')}".split()
    words = _tokenize_names(names)
    style = attrs.get("style", "").lower()
    is_hidden = "hidden" in attrs or re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", style
    )
    if (
        is_hidden
        or tag in _IGNORED_TAGS
        or tag not in _BLOCK_TAGS
        and any(map(_ADVERT_WORDS.fullmatch, words))
    ):
        role = HIDDEN
    elif tag == "form" or tag == "div" and any(map(_LAYOUT_NAME.fullmatch, names)):
        role = DOUBTFUL
    elif tag in _BOILERPLATE_TAGS or any(map(_BOILERPLATE_WORDS.fullmatch, words)):
        role = FURNITURE
    else:
        role = (
            HEADER
            if tag == "header" or any(map(_HEADER_WORDS.fullmatch, words))
            else CONTENT
        )
    return re.sub(r"[-_]\d+", "", names[0].lower()) if names else "", role


def _unescape_html(text: str) -> str:
    """Decode HTML entities, truncating long decimal character references first.

    Python rejects integers with thousands of digits, and eight are enough to identify an invalid code point.
    """
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Parser state: the stack of open elements and the text buffered since the last block boundary."""

    def __init__(self) -> None:
        self.root = self._holder = Node("body", "", CONTENT, None)
        self._tags = [""]
        self._open_counts: dict[str, int] = defaultdict(int)
        self._nodes: list[Node | None] = [self.root]  # None marks a hidden element.
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._blocks = 0

    def add_text(self, text: str) -> None:
        if self._nodes[-1]:
            self._holder = self._nodes[-1]
            self._pending.append(_unescape_html(text))
            self._link_chars += len(text) * self._in_link

    def end_block(self) -> None:
        if self._pending:
            if line := " ".join("".join(self._pending).split()):
                self._holder.blocks.append(
                    Block(self._blocks, line, min(self._link_chars, len(line)))
                )
            self._pending, self._link_chars, self._blocks = [], 0, self._blocks + 1

    def _close_innermost(self) -> str:
        self._nodes.pop()
        tag = self._tags.pop()
        self._open_counts[tag] -= 1
        return tag

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if not is_block and (tag in _VOID_TAGS or attributes.endswith("/")):
            return
        self._in_link |= tag == "a"
        while tag in _CLOSED_BY.get(self._tags[-1], ()):
            self._close_innermost()
        node = self._nodes[-1]
        if node and (
            is_block or tag in _IGNORED_TAGS or _MAYBE_HIDDEN.search(attributes)
        ):
            name, role = _classify_element(tag, attributes)
            if role == HIDDEN:
                node = None
            elif is_block:
                node = node.child(tag, name, role)
        if is_block or not node:
            self._tags.append(tag)
            self._nodes.append(node)
            self._open_counts[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in PROSE_TAGS
        is_open = self._open_counts.get(tag, 0) > 0
        while is_open:
            is_open = self._close_innermost() != tag


def parse_page(html: str) -> Node:
    """Parse HTML into a tree. Unclosed elements end with their parent, and unmatched end tags close nothing."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    for text, is_end_tag, tag, attributes in zip_longest(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.add_text(text)
        if tag:
            tag = tag.lower()
            if tag in _BOUNDARY_TAGS:
                builder.end_block()
            if is_end_tag:
                builder.close(tag)
            else:
                builder.open(tag, attributes)
    builder.end_block()
    for node in reversed(builder.root.descendants()):
        node.shape = Shape(node.label, tuple(child.shape for child in node.children))
    return builder.root
