"""Parse HTML into a well-nested token stream of block elements and text blocks.

Inline markup is flattened into the surrounding text. Scripts, styles, comments and controls are
dropped. Missing and unmatched end tags are repaired much as they are in a browser.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from enum import StrEnum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Role(StrEnum):
    """The semantic role of a page element, as indicated by its markup."""

    BOX = auto()
    PROSE = auto()
    HEADLINE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    HIDDEN = auto()


class OpenTag(NamedTuple):
    label: str
    role: Role


class Text(NamedTuple):
    text: str
    link_chars: int


class CloseTag(NamedTuple):
    pass


_PROSE_TAGS = frozenset(
    "p h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address details summary".split()
)
_CONTAINER_TAGS = frozenset(
    "div section center hgroup table caption thead tbody tfoot tr td th".split()
)
_TAG_ROLES = {
    **dict.fromkeys(_PROSE_TAGS, Role.PROSE),
    **dict.fromkeys(_CONTAINER_TAGS, Role.BOX),
    **dict.fromkeys(
        "nav aside footer form fieldset menu dialog search".split(), Role.FURNITURE
    ),
    **{
        "h1": Role.HEADLINE,
        "article": Role.ARTICLE,
        "main": Role.MAIN,
        "header": Role.HEADER,
        "template": Role.HIDDEN,
    },
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TEXT_TAGS = frozenset(
    "button select datalist label svg canvas object video audio".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in "script style title textarea noscript iframe noembed noframes".split()
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ANCHORED_TAGS = HEADINGS | {"dt"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# Keywords in a class, id or role attribute that identify adverts and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead banner footer
    contentinfo sidebar aside complementary widget related recommended share sharing social cookie cookies consent
    gdpr notice alert popup modal dialog newsletter subscribe signup login comment comments reply replies""".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_FRAGMENT_LINK = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_STATE_CLASS = re.compile(
    r"(?:has|with|no|is|tag|category)[-_]|.+[-_](?:open|closed|enabled|disabled|free)$"
)
_SERIAL_NUMBER = re.compile(r"[-_]\d{3,}$")


def tokens(html: str) -> Iterator[OpenTag | Text | CloseTag]:
    """Yield the page's tokens. Every ``OpenTag`` has a ``CloseTag``, and text is decoded, normalised and non-empty."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        slash, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if slash:
            parser.end(name)
        elif name not in _RAW_TEXT_END_PATTERNS:
            parser.start(name, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[name].search(html, position)
            position = end_match.end() if end_match else len(html)
        yield from parser.ready
        parser.ready.clear()
    parser.add_text(html[position:])
    parser.close_to(0)
    yield from parser.ready


class _BlockParser:
    """Track the stack of open block elements and buffer the current block's text."""

    def __init__(self):
        self.ready: list[OpenTag | Text | CloseTag] = []
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth: int | None = None
        self._muting: list[tuple[str, int]] = []

    def add_text(self, raw_text: str) -> None:
        if not self._muting:
            self._pieces.append(text := _decode_entities(raw_text))
            if self._link_depth is not None:
                self._link_chars += len(text.strip())

    def start(self, name: str, attributes: str) -> None:
        if name in _VOID_TAGS:
            if name in ("br", "hr"):
                self._end_block()
        elif name in _TAG_ROLES or "-" in name:
            self._end_block()
            while self._open and (
                self._open[-1] == "p"
                or self._open[-1] in _IMPLIED_END_TAGS.get(name, ())
            ):
                self.close_to(len(self._open) - 1)
            self._open.append(name)
            self._open_counts[name] += 1
            self.ready.append(_classify_element(name, attributes))
        elif (
            self._muting
            and name == self._muting[-1][0]
            or _should_skip_text(name, attributes)
        ):
            self._muting.append((name, len(self._open)))
        elif name == "a" and "href" in attributes.lower():
            # A heading's link to its own anchor is not navigation, so don't count it as link text.
            if not (
                self._open
                and self._open[-1] in _ANCHORED_TAGS
                and _FRAGMENT_LINK.search(attributes)
            ):
                self._link_depth = len(self._open)

    def end(self, name: str) -> None:
        if self._muting and name == self._muting[-1][0]:
            self._muting.pop()
        elif name == "a":
            self._link_depth = None
        elif self._open_counts[name]:
            while self._open[-1] != name:
                self.close_to(len(self._open) - 1)
            self.close_to(len(self._open) - 1)
        elif name in HEADINGS and self._open and self._open[-1] in HEADINGS:
            self.close_to(len(self._open) - 1)
        elif name == "p":
            self._end_block()

    def close_to(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            self.ready.append(CloseTag())
            self._open_counts[self._open.pop()] -= 1
        while self._muting and self._muting[-1][1] > depth:
            self._muting.pop()
        if self._link_depth is not None and self._link_depth > depth:
            self._link_depth = None

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.ready.append(Text(text, min(self._link_chars, len(text))))
            self._pieces, self._link_chars = [], 0


def _decode_entities(raw_text: str) -> str:
    # Python rejects integer strings with thousands of digits, and such values are not valid code points anyway.
    return (
        unescape(re.sub(r"&#\d{100,};?", "\ufffd", raw_text))
        if "&" in raw_text
        else raw_text
    )


@lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str) -> OpenTag:
    """Return the element's label (its tag plus its first two classes, falling back to its id) and role."""
    attrs = _parse_attributes(attributes)
    label_parts = [
        _SERIAL_NUMBER.sub("", class_name)[:40]
        for class_name in attrs.get("class", "").split()[:2]
    ]
    if not label_parts and attrs.get("id") and name not in _PROSE_TAGS | HEADINGS:
        label_parts = [re.sub(r"[-_]\d+$|\d{3,}$", "", attrs["id"][:40])]
    words = _name_words(
        attrs, ["class", "role"] if name in HEADINGS else ["class", "role", "id"]
    )
    role = _TAG_ROLES.get(name, Role.BOX)
    if _is_invisible(attrs):
        role = Role.HIDDEN
    elif words & _BOILERPLATE_WORDS and role not in (
        Role.MAIN,
        Role.HEADLINE,
        Role.HIDDEN,
    ):
        role = Role.FURNITURE
    elif role is Role.BOX:
        landmarks = {"main": Role.MAIN, "article": Role.ARTICLE}
        role = (
            Role.HEADER if "header" in words else landmarks.get(attrs.get("role"), role)
        )
    return OpenTag(".".join([name, *label_parts]), role)


@lru_cache(maxsize=4096)
def _should_skip_text(name: str, attributes: str) -> bool:
    """Return whether an inline element's text should be excluded from the enclosing block."""
    if attributes.endswith("/") or name in ("html", "head", "body"):
        return False
    attrs = _parse_attributes(attributes)
    return (
        name in _IGNORED_TEXT_TAGS
        or _is_invisible(attrs)
        or bool(_name_words(attrs, ["class", "id"]) & _ADVERT_WORDS)
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }


def _is_invisible(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))


def _name_words(attr_values: dict[str, str], attributes: list[str]) -> set[str]:
    names = [
        name
        for attribute in attributes
        for name in attr_values.get(attribute, "").split()
    ]
    return {
        word.lower()
        for name in names
        if not _STATE_CLASS.match(name)
        for word in _NAME_WORD.findall(name)
    }
