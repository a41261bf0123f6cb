"""A lenient HTML parser that extracts a page's block structure, even from malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT_NODE = "#text"

# Block-level elements, which end a text block. Other elements do not create nodes.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not parsed as markup and is excluded from the extracted text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose content is parsed as markup but is excluded from the extracted text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}(?:[\s/][^>]*+>?|>)|\Z") for tag in _RAW_TEXT_TAGS
}
_SCRIPT_TOKEN_PATTERN = re.compile(
    r"(?i)<!(?=--)|-->|<script(?=[\s/>])|</script(?:[\s/][^>]*+>?|>)"
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """A block element or a text node.

    ``parent`` is an index into the page's node list. ``names`` holds an element's class, id, role
    and itemprop values. ``linked`` is the number of characters of ``text`` inside links.
    """

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    linked: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into a root node followed by all visible blocks in document order.

    Line breaks end a block, character references are decoded and whitespace is collapsed. Runs in
    linear time regardless of nesting depth.
    """
    builder = _DomBuilder()
    pos = 0
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        closing, tag, attributes = markup.groups("")
        tag, pos = tag.lower(), markup.end()
        if closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not _is_self_closing(attributes):
            pos = _find_raw_text_end(html, pos, tag)
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    builder.end_text()
    return builder.nodes


class _DomBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, "body")]
        self._path, self._open = [0], Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        # The tag that suppresses text, its nesting count, and the stack depth where it opened.
        self._mute_tag = ""
        self._mute_count = 0
        self._mute_depth = 0
        # Open blocks inside an ignored element (e.g. a button) do not end the enclosing paragraph.
        self._mute_blocks = Counter()

    def add_text(self, raw: str) -> None:
        if raw and not self._mute_count:
            self._pieces.append(_decode_entities(raw))
            self._linked += self._in_link * len(self._pieces[-1].strip())

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.nodes.append(
                Node(self._path[-1], TEXT_NODE, "", text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
        if tag in _BLOCK_TAGS and self._mute_count and self._mute_tag in _IGNORED_TAGS:
            self._mute_blocks[tag] += 1
        elif tag in _BLOCK_TAGS:
            self.end_text()
            while self.nodes[self._path[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            names = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            self.nodes.append(Node(self._path[-1], tag, names.strip()))
            self._path.append(len(self.nodes) - 1)
            self._open[tag] += 1
        elif tag in ("br", "hr") and not self._mute_count:
            self.end_text()
        elif tag == "a":
            self._in_link = "href" in attrs

        if tag in _VOID_TAGS or tag in ("html", "body") or _is_self_closing(attributes):
            return
        if self._mute_count:
            self._mute_count += tag == self._mute_tag
        elif (
            tag in _IGNORED_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            self._mute_tag = "" if tag in _BLOCK_TAGS else tag
            self._mute_count, self._mute_depth = 1, len(self._path)
            self._mute_blocks.clear()

    def close(self, tag: str) -> None:
        if self._mute_count and tag == self._mute_tag:
            self._mute_count -= 1
        if tag == "a":
            self._in_link = False
        elif self._mute_count and self._mute_blocks[tag]:
            self._mute_blocks[tag] -= 1
        elif tag in _BLOCK_TAGS:
            self.end_text()
            while self._open[tag] and self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self.nodes[self._path.pop()].tag
        self._open[tag] -= 1
        self._in_link = False
        if len(self._path) < self._mute_depth:
            self._mute_count = 0
        return tag


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and all(
        attribute.end() < len(attributes)
        for attribute in _ATTRIBUTE.finditer(attributes)
    )


def _find_raw_text_end(html: str, pos: int, tag: str) -> int:
    """Return the end offset of a raw text element.

    A script may contain a nested script between ``<!--`` and ``-->`` (the double-escaped state).
    """
    if tag != "script":
        return _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
    escaped = double_escaped = False
    for token in _SCRIPT_TOKEN_PATTERN.finditer(html, pos):
        match token[0][:2]:
            case "<!":
                escaped = True
            case "--":
                escaped = double_escaped = False
            case "</" if double_escaped:
                double_escaped = False
            case "</":
                return token.end()
            case _:
                double_escaped = escaped
    return len(html)


def _decode_entities(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # References with thousands of digits exceed Python's integer parsing limit and are not
        # valid code points.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw))
