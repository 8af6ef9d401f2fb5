"""Parse an HTML page into text blocks and their DOM paths, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT_TOKEN = 0
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = HEADING_TAGS.union(
    CONTAINER_TAGS,
    _BOILERPLATE_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure li ol p pre summary "
    "tfoot th thead ul".split(),
)
# Maps a start tag to the elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "button iframe noscript script select style svg template textarea title".split()
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ad|advert|advertisement|advertising|banner|breadcrumb"
    r"|comment|complementary|consent|contentinfo|cookie|footer|header|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor"
    r"|sponsored|subscribe)s?(?![a-z])"
)
_QUOTED_STRING_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
_DIGITS_PATTERN = re.compile(r"\d+")


@dataclass(slots=True)
class Element:
    """A block-level element. Its token is a hash of its DOM path from the root."""

    token: int
    tag: str
    parent: "Element | None"
    is_furniture: bool


class TextBlock(NamedTuple):
    """The text between block-level tags. Its token is a hash of the text and its DOM path."""

    token: int
    element: Element
    text: str
    is_link: bool


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements (root first) and text blocks, both in document order.

    An element is flagged as boilerplate (``is_furniture``) if its own or an ancestor's markup
    indicates a menu, advert or similar. Ancestors of ``main`` and of the article title are never
    flagged.
    """
    elements = [Element(ROOT_TOKEN, "", None, False)]
    blocks = []
    current, open_tags = elements[0], Counter()
    text_parts = []
    in_link = False
    has_plain_text = False

    for text, tag, is_end, attributes in _tokenize(html):
        if text:
            text_parts.append(unescape(text))
            has_plain_text = has_plain_text or (
                not in_link and any(map(str.isalnum, text))
            )
        if tag == "a":
            in_link = not is_end
        if tag not in _BLOCK_TAGS and tag not in ("br", "hr"):
            continue
        if text_parts and (block_text := " ".join("".join(text_parts).split())):
            is_link = not has_plain_text and any(map(str.isalnum, block_text))
            blocks.append(
                TextBlock(
                    _compute_path_token(current, f" {block_text}"),
                    current,
                    block_text,
                    is_link,
                )
            )
        text_parts, has_plain_text = [], False

        if is_end and open_tags[tag]:
            closed_tag, in_link = None, False
            while closed_tag != tag:
                closed_tag, current = current.tag, current.parent
                open_tags[closed_tag] -= 1
        elif not is_end and tag in _BLOCK_TAGS:
            while current.tag == "p" or current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                open_tags[current.tag] -= 1
                current = current.parent
            current = _create_element(current, tag, attributes.lower())
            open_tags[tag] += 1
            elements.append(current)

    _propagate_boilerplate_flags(elements)
    return elements, blocks


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end, attributes)`` for each tag.

    Comments have an empty tag name, and the contents of elements such as ``script`` are skipped. A
    synthetic ``br`` at the end flushes any trailing text.
    """
    position, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(html, position):
        slash, name, attributes = match.groups("")
        tag = name.lower()
        yield html[position : match.start()], tag, bool(slash), attributes
        position = match.end()
        if tag in _SKIPPED_TAG_END_PATTERNS and not (
            slash or tag in unclosed_tags or attributes.endswith("/")
        ):
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    yield html[position:], "br", False, ""


def _create_element(parent: Element, tag: str, attributes: str) -> Element:
    names = ""
    is_boilerplate = tag in _BOILERPLATE_TAGS
    if attributes:
        # Strip digits, since names like "post-123" vary between pages with the same template.
        names = _DIGITS_PATTERN.sub(
            "", " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes))
        )
        is_hidden = _DISPLAY_NONE_PATTERN.search(attributes) or "hidden" in re.split(
            r"[\s=]+", _QUOTED_STRING_PATTERN.sub("", attributes)
        )
        is_boilerplate = bool(
            is_boilerplate or is_hidden or _BOILERPLATE_NAME_PATTERN.search(names)
        )
    return Element(
        _compute_path_token(parent, f"{tag} {names}"), tag, parent, is_boilerplate
    )


def _compute_path_token(parent: Element, name: str) -> int:
    return xxh3_64_intdigest(name.encode(errors="replace"), parent.token) >> 1


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    article_element_ids = set()
    content_ancestor_ids = set()
    for element in elements[1:]:
        if element.tag == "article" or id(element.parent) in article_element_ids:
            article_element_ids.add(id(element))
    title = next(
        (el for el in elements if el.tag == "h1" and id(el) in article_element_ids),
        None,
    )
    for element in reversed(elements[1:]):
        if (
            element.tag == "main"
            or element is title
            or id(element) in content_ancestor_ids
        ):
            element.is_furniture = False
            content_ancestor_ids.add(id(element.parent))
    for element in elements[1:]:
        element.is_furniture = element.is_furniture or element.parent.is_furniture
