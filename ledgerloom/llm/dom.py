"""Lenient parsing of possibly malformed HTML into a tree of block elements and their text blocks."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by parsing behavior. All other tags are inline: they neither end a text block nor create a node.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dd dt tr pre blockquote figure figcaption caption address summary".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside button center details dialog div dl fieldset footer form header hgroup legend main menu nav ol
    section select table tbody td tfoot th thead ul audio canvas object svg template video""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# A start tag implicitly closes an open element from the first set, unless one from the second lies between them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Matches a tag, comment or declaration, even if truncated at the end of the page, so no match is ever retried.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_TEXT_TAGS
}
# Truncates references to stay under Python's int conversion limit. No valid code point has more than seven digits.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class Element:
    """A block element. ``parent`` is an index into the element list; ``inside`` holds the tags of its children."""

    tag: str
    attributes: dict[str, str]
    parent: int
    inside: list[str] = field(default_factory=list)

    @property
    def name(self) -> str:
        """The tag plus its id and classes, whose digits are stripped because they vary across a template's pages."""
        if not self.attributes:
            return self.tag
        return self.tag + re.sub(
            "[0-9]+",
            "",
            f"#{self.attributes.get('id', '')}.{self.attributes.get('class', '')}",
        )


@dataclass
class TextBlock:
    """A run of whitespace-normalized text, with its element's index and its number of link characters."""

    element: int
    text: str
    link_chars: int


def parse_html(
    html: str,
    treat_as_block: Callable[[dict[str, str]], bool] = lambda attributes: False,
) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into elements (root first, parents before children) and non-empty text blocks in document order.

    Scripts, styles, comments and the title are skipped, and character references are decoded. An
    inline element is parsed as a block if ``treat_as_block`` returns true for its attributes. Runtime
    is linear in the page length, regardless of nesting depth.
    """
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : match.start()])
        is_end_tag, tag, raw_attrs = match.groups()
        pos, tag = match.end(), (tag or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if tag in _BREAK_TAGS:
            builder.add_break(tag)
        elif is_end_tag:
            builder.close(tag)
        elif tag in _NON_TEXT_TAGS:
            pos = (
                pos
                if raw_attrs.endswith("/")
                else _END_TAG_PATTERNS[tag].search(html, pos).end()
            )
        else:
            attributes = (
                {
                    name.lower(): "".join(values)
                    for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
                }
                if raw_attrs
                else {}
            )
            if (
                tag in FLOW_TAGS
                or tag in _CONTAINER_TAGS
                or (attributes and tag not in _VOID_TAGS and treat_as_block(attributes))
            ):
                builder.open(tag, attributes)
                if raw_attrs.endswith("/"):
                    builder.close(tag)
            else:
                builder.open_inline(tag)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder:
    """Parser state for incrementally building the element tree and text blocks."""

    def __init__(self) -> None:
        self.elements = [Element("body", {}, -1)]
        self.blocks = []
        self.path, self.depths = [0], {}
        self.open_inlines = Counter()
        self.pieces = []
        self.link_chars = 0
        self.is_in_link = False

    def add_text(self, text: str) -> None:
        if text:
            text = (
                unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.pieces.append(text)
            self.link_chars += len(text.strip()) if self.is_in_link else 0

    def add_break(self, tag: str) -> None:
        self.end_block()
        self.elements[self.path[-1]].inside.append(tag)

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(
                TextBlock(self.path[-1], text, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars = [], 0

    def open_inline(self, tag: str) -> None:
        self.elements[self.path[-1]].inside.append(tag)
        self.open_inlines[self.path[-1], tag] += 1
        self.is_in_link |= tag == "a"

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_block()
        current_tag = self.elements[self.path[-1]].tag
        if (current_tag == "p" and (tag in FLOW_TAGS or tag in _CONTAINER_TAGS)) or (
            current_tag in _HEADING_TAGS and tag in FLOW_TAGS
        ):
            self.close(current_tag)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(self._depth_of(name) for name in names)
                for names in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        self.elements[self.path[-1]].inside.append(tag)
        self.elements.append(Element(tag, attributes, self.path[-1]))
        self.depths.setdefault(tag, []).append(len(self.path))
        self.path.append(len(self.elements) - 1)

    def close(self, tag: str) -> None:
        self.is_in_link &= tag != "a"
        if self.open_inlines.get((self.path[-1], tag)):
            self.open_inlines[self.path[-1], tag] -= 1
        elif depth := self._depth_of(tag):
            self._close_from(depth)
        elif tag in FLOW_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()

    def _depth_of(self, tag: str) -> int:
        return self.depths[tag][-1] if self.depths.get(tag) else 0

    def _close_from(self, depth: int) -> None:
        self.end_block()
        while len(self.path) > depth:
            self.is_in_link &= not self.open_inlines.get((self.path[-1], "a"))
            self.depths[self.elements[self.path.pop()].tag].pop()
