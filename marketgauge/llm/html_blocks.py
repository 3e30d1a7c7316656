"""Parse HTML into blocks of visible text, tolerating malformed markup as browsers do."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags, grouped by how the parser handles them.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "math nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u var "
    "wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
CONTAINER_TAGS = frozenset(
    ["", *"article body center div html main section td".split()]
)
# Open elements that each start tag implicitly closes, in addition to ``p``.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Page zones, and the keywords in tag names, roles, ids and classes that identify them.
CONTENT = "content"
FRAME = "frame"
CLUTTER = "clutter"
COMMENTS = "comments"
TAG_ZONES = {
    "article": CONTENT,
    "main": CONTENT,
    "header": FRAME,
    **dict.fromkeys("aside dialog footer form label menu nav".split(), CLUTTER),
}
HINT_ZONES = {
    COMMENTS: "comment comments commentlist discussion disqus replies reply respond responses",
    CLUTTER: "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr legal "
    "login menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related search share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags toolbar widget",
    FRAME: "head header masthead topbar",
    CONTENT: "article articlebody content entry main post story",
}
HINTS = {word: zone for zone, words in HINT_ZONES.items() for word in words.split()}

MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>])[^>]*
        (?:(?<=/)>|>?(?P<inside>.*?)(?:</(?P=raw)\s*>|\Z))
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-ads" describe an element's state or topic, not its role.
MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
HINT_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the block indices ``[first, end)``.

    Elements share a ``path`` if their tags and classes match at every level up to the root.
    """

    tag: str = ""
    parent: "Element | None" = None
    inline: bool = False
    hidden: bool = False
    linked: bool = False
    hint: str | None = None
    path: int = 0
    first: int = 0
    end: int = 0

    def holds(self, block_index: int) -> bool:
        """Return whether this element contains the block at ``block_index``."""
        return self.first <= block_index < self.end


class Block(NamedTuple):
    """The text between two block boundaries, with its link density and containing element."""

    text: str
    link_share: float
    element: Element


class Page:
    """A page's ``title``, text ``blocks`` and block-level ``elements``, parsed in a single pass."""

    def __init__(self, markup: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element()]
        self._open = self.elements[:]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0
        position = 0
        for match in MARKUP.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            raw_tag, raw_text, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_text and not self.title and raw_tag.lower() == "title":
                self.title = " ".join(_decode_entities(raw_text).split())
        self._add_text(markup[position:])
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)
        self._wrap_loose_lines()

    @property
    def _container(self) -> Element:
        """The innermost open block-level element."""
        return self._open[-1].parent if self._open[-1].inline else self._open[-1]

    def _add_text(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(_decode_entities(text))
            self._linked += len(self._parts[-1].strip()) if self._open[-1].linked else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._linked / len(text), 1), self._container)
                )
            self._parts, self._linked = [], 0

    def _wrap_loose_lines(self) -> None:
        """Wrap each text block directly inside a multi-block container in a synthetic ``p``."""
        for i, block in enumerate(self.blocks):
            parent = block.element
            if parent.end - parent.first > 1 and parent.tag in CONTAINER_TAGS:
                self.elements.append(Element("p", parent, path=~parent.path))
                self.blocks[i] = block._replace(element=self.elements[-1])

    def _start(self, tag: str, attributes: str) -> None:
        hint, classes, is_hidden, is_link = _parse_attributes(tag, attributes)
        is_inline = tag in INLINE_TAGS and hint in (None, CONTENT)
        if tag not in INLINE_TAGS and not self._open[-1].hidden:
            while (
                self._container.tag == "p"
                or self._container.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._container)
        if not is_inline and not self._open[-1].hidden:
            self._end_block()
        if tag in VOID_TAGS or (tag in INVISIBLE_TAGS and attributes.endswith("/")):
            return
        enclosing = self._open[-1]
        element = Element(
            tag,
            self._container,
            is_inline or enclosing.hidden,
            is_hidden or enclosing.hidden,
            is_link or enclosing.linked,
            hint,
            hash((self._container.path, tag, classes)),
            len(self.blocks),
        )
        if not element.inline:
            self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def _end(self, tag: str) -> None:
        if self._open_by_tag[tag]:
            element = self._open_by_tag[tag][-1]
            # A misnested formatting end tag must not close block elements opened inside it.
            is_formatting = element.inline and not (element.hidden or element.linked)
            if not is_formatting or element.parent is self._container:
                self._close(element)
        elif tag == "p":
            self._end_block()

    def _close(self, element: Element) -> None:
        closed = None
        while closed is not element:
            if not self._open[-1].inline:
                self._end_block()
            closed = self._open.pop()
            closed.end = len(self.blocks)
            self._open_by_tag[closed.tag].pop()


def _decode_entities(text: str) -> str:
    return html.unescape(OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text


def _parse_attributes(tag: str, attributes: str) -> tuple[str | None, str, bool, bool]:
    """Return an element's zone hint, its classes, whether it is hidden and whether it is a link."""
    if not attributes or tag in ("html", "body"):
        return TAG_ZONES.get(tag), "", tag in INVISIBLE_TAGS, False
    values = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    hints = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    zones = {
        HINTS.get(word.lower())
        for word in HINT_WORD.findall(MODIFIER_CLASS.sub("", hints))
    }
    zones.add(TAG_ZONES.get(tag))
    is_hidden = (
        tag in INVISIBLE_TAGS
        or "hidden" in values
        or HIDDEN_STYLE.search(values.get("style", ""))
    )
    zone = next((zone for zone in HINT_ZONES if zone in zones), None)
    return (
        zone,
        values.get("class", ""),
        bool(is_hidden),
        tag == "a" and "href" in values,
    )
