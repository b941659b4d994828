"""Parse HTML into blocks of visible text and classify each block by its markup."""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Block zones: explicitly marked article content, unmarked content, or boilerplate (page chrome).
ARTICLE, UNDECLARED, CHROME = "a", "u", "c"

# HTML tags grouped by layout behaviour, plus tags that never contain main content.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q ruby s samp small source span strike strong sub sup time tt u var wbr "
    "button input select svg".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd td th tr option".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_CONTAINER_TAGS = frozenset("div section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|is|tag|category)[-_]\S*")
_ARTICLE_NAME = re.compile(
    r"\b(?:article|entry|post|story)[-_]*(?:body|content|text)\b"
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Container(NamedTuple):
    """A container element. `kind` is a hash of the tags and classes on its path from the root."""

    kind: int = 0
    number: int = 0
    is_article: bool = False


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item.

    `home` is the enclosing article element or, if there is none, the nearest named container.
    """

    zone: str
    tag: str
    text: str
    home: Container


class _Element(NamedTuple):
    """An open element and its inherited state, including its block tag and boilerplate depth."""

    tag: str = ""
    block: str = "body"
    chrome: int = 0
    declared: bool = False
    heading_only: bool = False
    home: Container = Container()
    link: bool = False
    unseen: bool = False


def extract_blocks(page: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated, as in a browser.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return _assign_zones(parser.blocks)


class _BlockParser:
    def __init__(self):
        self.blocks: list[tuple[_Element, str, bool]] = []
        self._stack, self._open = [_Element()], Counter()
        self._pieces: list[str] = []
        self._only_links = True

    def text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._pieces.append(html.unescape(text))
            if self._only_links and not element.link:
                self._only_links = not any(map(str.isalnum, self._pieces[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
            if tag != "br" and self._open["p"]:
                self.close("p")
            if tag in _CLOSED_BY_SIBLING and self._stack[-1].block == tag:
                self.close(tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._stack.append(
                _create_child_element(
                    self._stack[-1], tag, attributes, len(self.blocks)
                )
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            if tag in _INLINE_TAGS and self._stack[-1].tag not in _INLINE_TAGS:
                return
            self._open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._stack[-1], text, self._only_links))
            self._pieces, self._only_links = [], True


def _create_child_element(
    parent: _Element, tag: str, attributes: str, first_block: int
) -> _Element:
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_hidden = False
    names = ""
    is_header = tag == "header"
    is_article = tag == "article"
    is_main = tag == "main"
    if attributes and tag not in ("html", "body", "main"):
        pairs = _ATTRIBUTE.findall(attributes.lower())
        values = {name: value.strip("\"'") for name, value in pairs}
        is_hidden = "hidden" in values or bool(
            _INVISIBLE_STYLE.search(values.get("style", ""))
        )
        if names := " ".join(
            filter(None, map(values.get, ("class", "id", "role", "itemprop")))
        ):
            words = re.findall("[a-z]+", _STATE_CLASS.sub("", names))
            is_header |= "header" in words and tag not in _HEADING_TAGS
            is_boilerplate |= is_header or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            is_main = values.get("role") == "main"
            is_article |= bool(_ARTICLE_NAME.search(names))
    in_link = parent.link or tag == "a"
    is_hidden = parent.unseen or is_hidden
    if tag in _INLINE_TAGS:
        return _Element(tag, *parent[1:-2], in_link, is_hidden or is_boilerplate)
    # A header inside an article is also boilerplate, except for its headings.
    is_article_header = is_header and parent.declared
    depth = parent.chrome + (is_boilerplate and not is_article_header)
    container = parent.home
    if not container.is_article and (is_article or (names and tag in _CONTAINER_TAGS)):
        name = f"{tag} {names}".encode().translate(None, b"0123456789")
        container = Container(zlib.crc32(name, container.kind), first_block, is_article)
    in_content = parent.declared or is_article or is_main
    return _Element(
        tag,
        tag,
        depth,
        in_content,
        parent.heading_only or is_article_header,
        container,
        in_link,
        is_hidden,
    )


def _assign_zones(blocks: list[tuple[_Element, str, bool]]) -> list[Block]:
    # Some sites wrap the whole page in a boilerplate tag such as <form>, so depth is relative.
    depths = [
        elem.chrome
        for elem, _, only_links in blocks
        if elem.declared or not (elem.chrome or only_links)
    ]
    base_depth = min(depths, default=0)
    has_article = any(
        elem.declared and elem.chrome == base_depth for elem, _, _ in blocks
    )

    def get_zone(elem: _Element, only_links: bool) -> str:
        if elem.chrome != base_depth or (
            elem.heading_only and elem.block not in _HEADING_TAGS
        ):
            return CHROME
        if elem.declared:
            return ARTICLE
        return (
            CHROME if only_links or (has_article and elem.block != "h1") else UNDECLARED
        )

    return [
        Block(get_zone(elem, only_links), elem.block, text, elem.home)
        for elem, text, only_links in blocks
    ]
