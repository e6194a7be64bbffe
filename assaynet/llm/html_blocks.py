"""Parse an HTML page into text blocks, each with its tag path from the root.

Malformed markup is tolerated, including missing, unmatched and truncated end tags. Time and memory
are linear in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements continue the current block; all others start a new one.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that a start tag implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements that can appear inside a paragraph but hold none of the page's main text.
_EMBEDDED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Tags, and words in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = _EMBEDDED_TAGS | set(
    "aside dialog footer form header menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Class names containing these words describe the surrounding layout, not the element itself.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,9})[0-9]*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A tree node for all elements with the same path of tags and class names from the root.

    ``marked`` holds the tag or words that identify those elements as boilerplate.
    """

    tag: str
    parent: TagPath | None
    marked: frozenset[str] = frozenset()
    children: dict[tuple, TagPath] = field(default_factory=dict)


@dataclass(frozen=True, slots=True)
class Block:
    """A block of whitespace-collapsed text and the number of its characters inside links."""

    path: TagPath
    text: str
    link_chars: int


def parse_blocks(page: str) -> tuple[list[TagPath], list[Block]]:
    """Return the page's tag paths, parents first, and its non-empty blocks in document order."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self._here = TagPath("", None)
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0
        self.paths, self.blocks = [self._here], []

    def add_text(self, text: str) -> None:
        text = html.unescape(
            _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
        )
        self._parts.append(text)
        self._link_chars += len(" ".join(text.split())) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._here, text, self._link_chars))
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or tag in _EMBEDDED_TAGS and raw_attrs.endswith("/"):
            self._parts.append(" " if tag in ("br", "hr") else "")
            return
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        self._in_link = "href" in attrs if tag == "a" else self._in_link
        names, markers = _extract_names_and_markers(tag, attrs)
        if tag in _INLINE_TAGS and (not markers or self._open_tags["pre"]):
            return
        self.end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, set()) | (
            set() if tag in _INLINE_TAGS | _EMBEDDED_TAGS else {"p"}
        )
        while self._here.tag in tags_to_close:
            self._leave()
        child_key = (tag, () if tag == "p" else names, markers)
        if child_key not in self._here.children:
            self._here.children[child_key] = TagPath(tag, self._here, markers)
            self.paths.append(self._here.children[child_key])
        self._here = self._here.children[child_key]
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag in _INLINE_TAGS and tag != "a"
        if self._open_tags[tag]:
            self.end_block()
            while self._leave() != tag:
                pass

    def _leave(self) -> str:
        closed_tag, self._here = self._here.tag, self._here.parent
        self._open_tags[closed_tag] -= 1
        return closed_tag


def _extract_names_and_markers(
    tag: str, attrs: dict[str, str]
) -> tuple[tuple[str, ...], frozenset[str]]:
    """Return the words in an element's class, id and role, and its boilerplate markers.

    A heading's id is ignored, since it usually just repeats the heading text.
    """
    names: list[str] = []
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    for name in " ".join(attrs.get(key, "") for key in keys).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        names += words if _LAYOUT_WORDS.isdisjoint(words) else ()
    markers = {tag} & _BOILERPLATE_TAGS
    if tag not in ("html", "body", "main"):
        markers |= _BOILERPLATE_WORDS.intersection(names)
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            markers.add("hidden")
    return tuple(names), frozenset(markers)
