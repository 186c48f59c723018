"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from blockweir.llm.markup import tokens

# HTML tags grouped by layout and closing behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
}
# ARIA roles that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Vocabulary for class and id names: boilerplate keywords, neutral layout words, and state classes
# (such as "has-sidebar") that mention boilerplate without marking the element as boilerplate.
_BOILERPLATE_WORD = re.compile(
    r"ads?|adsense|adslot|advert[a-z]*|alert|banner|breadcrumbs?|byline|comments?|consent|cookies?|"
    r"copyright|disqus|foot|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|"
    r"pagination|popup|promo[a-z]*|related|replies|reply|respond|share|sharing|side|sidebar|signup|social|"
    r"sponsor[a-z]*|subscribe|toolbar|topbar|widgets?"
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons column container content entry form global inline inner "
    "item left links list main outer page panel post posts primary right secondary section site slot text thread top "
    "unit wrap wrapper".split()
)
_STATE_NAME = re.compile(r"(?<!\S)(?:has|is|no|with|without|category|tag)[-_]\S*")
_NAME_WORD = re.compile("[a-z]+")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


class BoilerplateLikelihood(IntEnum):
    """How likely an element is to be boilerplate rather than main content."""

    NONE = 0
    SOME = 1
    STRONG = 2


@dataclass(slots=True)
class Element:
    """A block element. ``parent`` is an index into the page's element list, always lower than the element's own."""

    tag: str
    parent: int
    classes: str = ""
    names: str = ""
    class_doubt: BoilerplateLikelihood = BoilerplateLikelihood.NONE
    id_doubt: BoilerplateLikelihood = BoilerplateLikelihood.NONE
    id_words: tuple[str, ...] = ()


class Block(NamedTuple):
    """Text between block boundaries or line breaks, with whitespace collapsed to single spaces."""

    owner: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """A parser stack entry. ``is_muted`` drops its text; ``is_sealed`` isolates its markup from the outer tree."""

    tag: str
    owner: int
    is_sealed: bool
    is_muted: bool
    is_link: bool


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements and text blocks in document order. The first element is the page root.

    Non-content text, such as scripts, navigation and hidden elements, is dropped.
    """
    builder = _TreeBuilder()
    for token in tokens(html):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.attributes is None:
            builder.close(token.name)
        else:
            builder.open(*token)
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element("body", -1)]
        self.blocks: list[Block] = []
        self._stack = [
            _OpenElement("", 0, is_sealed=False, is_muted=False, is_link=False)
        ]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if not self._stack[-1].is_sealed:
            self._close_implied(tag)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._push(tag, attributes)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].is_sealed:
            self.end_block()
        while self._open_tags[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].is_sealed:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, data: str) -> None:
        if not self._stack[-1].is_muted:
            self._parts.append(data)
            if self._stack[-1].is_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._stack[-1].owner, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        if tag == "br":
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.elements[self._stack[-1].owner].tag
            ) == "p" or open_tag in _CLOSED_BY.get(tag, ()):
                self.close(open_tag)
        elif tag == "a":
            self.close("a")

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        _, owner, is_sealed, is_muted, is_link = self._stack[-1]
        is_sealed = is_sealed or tag in _NON_CONTENT_TAGS
        is_muted = is_muted or is_sealed or _is_hidden(attributes)
        classes, element_id = (
            "" if is_muted else _normalize_names(attributes.get(key, ""))
            for key in ("class", "id")
        )
        class_likelihood = (
            BoilerplateLikelihood.STRONG
            if tag in ("form", "header")
            else _get_boilerplate_likelihood(classes)
        )
        if tag in _BLOCK_TAGS and not is_sealed:
            id_fields = _get_boilerplate_likelihood(element_id), tuple(
                _NAME_WORD.findall(element_id)
            )
            names = f"{classes} {element_id}"
            self.elements.append(
                Element(
                    tag,
                    owner,
                    attributes.get("class", ""),
                    names,
                    class_likelihood,
                    *id_fields,
                )
            )
            owner = len(self.elements) - 1
        elif class_likelihood is BoilerplateLikelihood.STRONG and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            is_muted = True
        # A fragment link in a heading is the heading's own anchor, so it does not count as link text.
        is_anchor = self.elements[owner].tag in HEADINGS and attributes.get(
            "href", ""
        ).startswith("#")
        is_link = is_link or tag == "a" and "href" in attributes and not is_anchor
        self._stack.append(_OpenElement(tag, owner, is_sealed, is_muted, is_link))
        self._open_tags[tag] += 1


def _normalize_names(names: str) -> str:
    return names and _STATE_NAME.sub("", _CAMEL_CASE_BOUNDARY.sub("-", names).lower())


def _get_boilerplate_likelihood(names: str) -> BoilerplateLikelihood:
    """Rate full matches like ``site-footer`` STRONG, and partial ones like ``side-effects`` (possibly a topic) SOME."""
    likelihood = BoilerplateLikelihood.NONE
    for name in names.split():
        matches = [
            _BOILERPLATE_WORD.fullmatch(word)
            for word in _NAME_WORD.findall(name)
            if word not in _LAYOUT_WORDS
        ]
        if any(matches):
            likelihood = max(
                likelihood,
                (
                    BoilerplateLikelihood.STRONG
                    if all(matches)
                    else BoilerplateLikelihood.SOME
                ),
            )
    return likelihood


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDING_STYLE.search(attributes.get("style", "")) is not None
    )


def sum_subtrees(
    elements: list[Element], values: Iterable[tuple[int, float]]
) -> list[float]:
    """Sum the (element index, value) pairs over each element's subtree, including the element itself."""
    totals = [0.0] * len(elements)
    for index, value in values:
        totals[index] += value
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def with_descendants(elements: list[Element], roots: set[int]) -> set[int]:
    """Return the indices in ``roots`` together with those of all their descendants."""
    indices = set(roots)
    for index, element in enumerate(elements):
        if element.parent in indices:
            indices.add(index)
    return indices


def get_first_block_indices(
    elements: list[Element], blocks: list[Block]
) -> dict[int, int]:
    """Map each non-root element that contains text to the index of its first block."""
    first_blocks: dict[int, int] = {}
    for block_index, block in enumerate(blocks):
        element_index = block.owner
        while element_index > 0 and element_index not in first_blocks:
            first_blocks[element_index], element_index = (
                block_index,
                elements[element_index].parent,
            )
    return first_blocks
