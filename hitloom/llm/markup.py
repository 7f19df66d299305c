"""Tokenize HTML into tags and text nodes, each annotated with its kind and DOM context."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import groupby
from operator import attrgetter

NameFeatures = tuple[tuple[str, float], ...]
"""Sparse features as (name, value) pairs."""


class TokenKind(IntEnum):
    """Token category. ``LINK_WORDS`` and ``LINK_TAG`` apply to blocks that are mostly links."""

    TITLE_WORDS = 0
    PROSE_WORDS = 1
    LOOSE_WORDS = 2
    LINK_WORDS = 3
    INLINE_TAG = 4
    LINK_TAG = 5
    PARAGRAPH_TAG = 6
    LAYOUT_TAG = 7


# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 br hr pre blockquote ul ol li dl dt dd figure figcaption caption address "
    "details summary".split()
)
_LAYOUT_TAGS = set(
    "html body main article section div center table thead tbody tfoot tr td th header hgroup "
    "footer nav aside menu form fieldset dialog".split()
)
_BOILERPLATE_TAGS = set("header footer nav aside menu form dialog".split())
# These elements contain controls, fallback content or graphics, never page text.
_NON_TEXT_TAGS = set(
    "button select noscript template iframe object svg canvas audio video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# A title's scope expands until it includes this many additional words, more than a byline has.
_MIN_TITLED_WORDS = 40
# Maximum number of name features per word, taken from the nearest enclosing elements.
_MAX_NAME_FEATURES = 32

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)
      | (?P<text>(?:[^<]++|<(?![a-z!?/]))++)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_MODIFIER = re.compile(r"\b(?:has|with|without|no|is|tag|category)[-_]\S+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, linked to its parent and its nearest block and article (possibly itself)."""

    name: str
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    attributes: str = ""
    is_hidden: bool = False
    is_aside: bool = False
    holds_title: bool = False
    words: int = 0
    place: str = "without title"
    clues: NameFeatures = ()


@dataclass(slots=True)
class Token:
    """A tag or a text node. Text tokens with the same ``block`` belong to the same line."""

    kind: TokenKind
    element: Element
    block: int
    text: str = ""
    size: int = 1

    @property
    def features(self) -> NameFeatures:
        """The token's kind and region, plus the enclosing elements' name features for text.

        A tag is considered outside its own element, so it uses the parent's region.
        """
        if self.text:
            return (f"{self.kind.name} {self.element.place}", 1.0), *self.element.clues
        return ((f"{self.kind.name} {self.element.parent.place}", 1.0),)


def tokenize_html(html: str) -> list[Token]:
    """Return the visible tokens in order, skipping scripts and styles. Accepts malformed HTML."""
    tokens, elements = _parse(html)
    _mark_link_blocks(tokens)
    for token in tokens:
        token.element.words += token.size if token.kind < TokenKind.LINK_WORDS else 0
    for element in reversed(elements[1:]):
        element.parent.words += element.words
    _mark_title_regions(elements)
    for element in elements[1:]:
        _collect_name_features(element, elements[0].words)
    return tokens


def iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, str]]:
    """Yield the id and whitespace-normalized text of each non-empty block."""
    for block_id, block_tokens in groupby(
        (token for token in tokens if token.text), attrgetter("block")
    ):
        if words := "".join(token.text for token in block_tokens).split():
            yield block_id, " ".join(words)


class _OpenElementStack:
    """Stack of open elements, with browser-style recovery from malformed HTML."""

    def __init__(self) -> None:
        self.top = Element("")
        self.top.block = self.top
        self.all, self.counts = [self.top], Counter()

    def begin(self, name: str, attributes: str) -> Element:
        if (
            name == "a"
            or name != "br"
            and (name in _PARAGRAPH_TAGS or name in _LAYOUT_TAGS)
        ):
            self.end("a" if name == "a" else "p")
        while (
            name in _IMPLIED_END_TAGS
            and self.top.block.name in _IMPLIED_END_TAGS[name].split()
        ):
            self.end(self.top.block.name)
        parent = self.top
        element = Element(name, parent, parent.block, parent.article, attributes)
        element.is_hidden = (
            parent.is_hidden or name in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        if name in _LAYOUT_TAGS or name in _PARAGRAPH_TAGS:
            element.block = element
        if name == "article":
            element.article = element
        self.all.append(element)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self.top = element
            self.counts[name] += 1
        return element

    def end(self, name: str) -> Element | None:
        while self.counts[name]:
            element, self.top = self.top, self.top.parent
            self.counts[element.name] -= 1
            if element.name == name:
                return element
        return None


def _parse(html: str) -> tuple[list[Token], list[Element]]:
    tokens = []
    stack = _OpenElementStack()
    block_id = 0
    for _, closing, name, attributes, text in _TOKEN.findall(
        html.removeprefix("\ufeff")
    ):
        if text and not stack.top.is_hidden:
            text, element = _decode_entities(text), stack.top
            word_count = len(text.split())
            block_tag = element.block.name
            kind = (
                TokenKind.PROSE_WORDS
                if block_tag in _PARAGRAPH_TAGS
                else TokenKind.LOOSE_WORDS
            )
            if block_tag == "h1":
                kind = TokenKind.TITLE_WORDS
            elif stack.counts["a"]:
                kind = TokenKind.LINK_WORDS
            tokens.append(Token(kind, element, block_id, text, word_count))
        elif name := name.lower():
            kind = TokenKind.LINK_TAG if name == "a" else TokenKind.INLINE_TAG
            if name in _PARAGRAPH_TAGS or name in _LAYOUT_TAGS:
                kind = (
                    TokenKind.LAYOUT_TAG
                    if name in _LAYOUT_TAGS
                    else TokenKind.PARAGRAPH_TAG
                )
                block_id = block_id + 1
            element = stack.end(name) if closing else stack.begin(name, attributes)
            if element and not element.is_hidden:
                tokens.append(Token(kind, element, block_id))
    return tokens, stack.all


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are never valid code points.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }


@lru_cache(maxsize=4096)
def _is_hidden(attributes: str) -> bool:
    attrs = _parse_attributes(attributes)
    has_hidden_attr = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return has_hidden_attr or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))


@lru_cache(maxsize=4096)
def _extract_name_features(attributes: str) -> NameFeatures:
    """Split class, role, itemprop and id into words that share their attribute's weight equally.

    An id gets half weight, since it is derived from heading text as often as from a role.
    """
    attrs = _parse_attributes(attributes)
    features = []
    for key, weight in {"class": 1, "role": 1, "itemprop": 1, "id": 0.5}.items():
        parts = _NAME_PART.findall(_MODIFIER.sub("", attrs.get(key, "")))
        features += [(part.lower(), weight / len(parts)) for part in parts]
    return tuple(features)


def _mark_link_blocks(tokens: list[Token]) -> None:
    """Reclassify links as prose in blocks with low link density."""
    blocks_with_links = {
        token.block for token in tokens if token.kind is TokenKind.LINK_WORDS
    }
    for _, group in groupby(
        (t for t in tokens if t.block in blocks_with_links), attrgetter("block")
    ):
        block_tokens = list(group)
        non_link_words = sum(
            token.size for token in block_tokens if token.kind < TokenKind.LINK_WORDS
        )
        if 2 * non_link_words >= sum(
            token.size for token in block_tokens if token.kind is TokenKind.LINK_WORDS
        ):
            prose_kinds = {
                TokenKind.LINK_WORDS: TokenKind.PROSE_WORDS,
                TokenKind.LINK_TAG: TokenKind.INLINE_TAG,
            }
            for token in block_tokens:
                token.kind = prose_kinds.get(token.kind, token.kind)


def _mark_title_regions(elements: list[Element]) -> None:
    """Mark whether each element is within a title's scope. A page can have several titles."""
    title_tags = ("h1", "h2", "article")
    candidates = (
        [e for e in elements if e.name == name and e.words] for name in title_tags
    )
    scopes = set(map(_find_title_scope, next(filter(None, candidates), ())))
    # A site name's scope covers the whole page, so discard any scope that contains another.
    for element in reversed(elements[1:]):
        element.parent.holds_title |= element.holds_title or element in scopes
    scopes = {scope for scope in scopes if not scope.holds_title}
    signatures = {
        _element_signature(scope)
        for scope in scopes
        if scope.attributes and scope.name != "article"
    }
    for element in elements if scopes else ():
        element.holds_title |= element in scopes
        parent_in_scope = element.parent and element.parent.place == "under title"
        in_scope = (
            parent_in_scope
            or element in scopes
            or _element_signature(element) in signatures
        )
        element.place = "under title" if in_scope else "away from title"


def _find_title_scope(title: Element) -> Element:
    """Return the element that contains a title and the content it introduces."""
    scope = title.article or title
    while (
        not scope.article
        and scope.parent
        and scope.words < title.words + _MIN_TITLED_WORDS
    ):
        scope = scope.parent
    return scope


def _element_signature(element: Element) -> tuple:
    """Return a key that matches sibling elements likely to be sections of the same text."""
    return element.parent, element.name, element.attributes


def _collect_name_features(element: Element, page_words: int) -> None:
    """Set an element's name features from its enclosing blocks and its own tag and attributes."""
    parent, name = element.parent, element.name
    element.clues, element.is_aside = parent.clues, parent.is_aside
    # Names on a wrapper around the title and most of the text describe the page, not a section.
    is_page_wrapper = element.holds_title and 2 * element.words > page_words
    if element.block is not element or name in ("html", "body") or name[1:].isdigit():
        return
    own_features = () if is_page_wrapper else _extract_name_features(element.attributes)
    if name == "article":
        # Per the HTML standard, a nested article is a comment or a related item.
        article_type = (
            "titled"
            if element.holds_title
            else "nested" if parent.article else "untitled"
        )
        own_features = (*own_features, (f"<{article_type}-article>", 1.0))
        element.is_aside |= article_type == "nested"
    elif (
        name in _BOILERPLATE_TAGS
        and not is_page_wrapper
        and not (name == "header" and _is_content_header(element))
    ):
        own_features, element.is_aside = (*own_features, (f"<{name}>", 1.0)), True
    element.clues = (*parent.clues, *own_features)[-_MAX_NAME_FEATURES:]


def _is_content_header(header: Element) -> bool:
    parent = header.parent
    return (
        bool(parent.article)
        or parent.place == "under title"
        and parent.name not in ("", "body")
    )
