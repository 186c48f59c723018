"""Detect reader comments from page structure: a byline above each comment, or a heading above the section."""

import re
from collections import defaultdict

from blockweir.llm.page_tree import (
    HEADINGS,
    Block,
    BoilerplateLikelihood,
    Element,
    get_first_block_indices,
    sum_subtrees,
)

_MAX_BYLINE_CHARS = 60
_POST_TAGS = frozenset("article div li".split())
_MONTH = "(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*"
_DATE = re.compile(
    rf"\d\.? {_MONTH}|\b{_MONTH}\.? \d|\d[-./]\d\d?[-./]\d\d|\d:\d\d|\d \w+ ago\b",
    re.IGNORECASE,
)
_ATTRIBUTION_VERB = re.compile(
    r"\b(?:says|wrote|writes|replied|commented):?$", re.IGNORECASE
)
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(?:(comments?)|replies|responses)( \(\d+\))?:?"
)


def find_comment_candidates(
    elements: list[Element], blocks: list[Block]
) -> dict[int, BoilerplateLikelihood]:
    """Find elements that start with a short, byline-like line followed by more content.

    Byline markers are an author link, a date and an attribution verb. Two or more give a ``STRONG`` boilerplate
    likelihood. Fewer give only ``SOME``, even if all similar siblings start this way, because step lists and
    timelines do too. Since comments follow an article, a standalone element qualifies only after a longer text
    block. An element that contains a title never qualifies.
    """
    block_counts = sum_subtrees(elements, ((block.owner, 1) for block in blocks))
    title_counts = sum_subtrees(
        elements,
        ((index, 1) for index, element in enumerate(elements) if element.tag == "h1"),
    )
    first_prose_index = _find_first_prose_index(elements, blocks)
    sibling_groups = defaultdict(dict)
    for index, block_index in get_first_block_indices(elements, blocks).items():
        if elements[index].tag in _POST_TAGS:
            n_markers = (
                _count_byline_markers(elements, blocks[block_index])
                if block_counts[index] > 1 and not title_counts[index]
                else None
            )
            sibling_groups[
                elements[index].parent, elements[index].tag, elements[index].classes
            ][index] = (n_markers, block_index)
    candidates = {}
    for group in sibling_groups.values():
        is_series = len(group) > 1 and all(
            n_markers is not None for n_markers, _ in group.values()
        )
        for index, (n_markers, block_index) in group.items():
            if is_series or n_markers and block_index > first_prose_index:
                candidates[index] = (
                    BoilerplateLikelihood.STRONG
                    if n_markers >= 2
                    else BoilerplateLikelihood.SOME
                )
    return candidates


def remove_comment_sections(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Remove headings such as "3 Comments" that follow the article, along with the rest of their sections.

    A bare "Responses" or "Replies" heading without a count is kept, since it could be part of the article.
    """
    first_prose_index = _find_first_prose_index(elements, blocks)
    first_block_indices = get_first_block_indices(elements, blocks)
    block_counts = sum_subtrees(elements, ((block.owner, 1) for block in blocks))
    content_blocks = []
    section_end = 0
    heading_tag = ""
    for index, block in enumerate(blocks):
        tag = elements[block.owner].tag
        if tag in HEADINGS and (index >= section_end or tag <= heading_tag):
            section_end = 0
            match = _COMMENTS_HEADING.fullmatch(block.text.lower())
            if match and any(match.groups()) and index > first_prose_index:
                section = block.owner
                while section > 0 and block_counts[section] == 1:
                    section = elements[section].parent
                section_end = (
                    first_block_indices.get(section, 0) + block_counts[section]
                )
                heading_tag = tag
        if index >= section_end:
            content_blocks.append(block)
    return content_blocks


def _find_first_prose_index(elements: list[Element], blocks: list[Block]) -> int:
    """Return the index of the first block longer than a byline, searching from the title if there is one."""
    title_index = next(
        (
            index
            for index, block in enumerate(blocks)
            if elements[block.owner].tag == "h1"
        ),
        0,
    )
    prose_indices = (
        index
        for index in range(title_index, len(blocks))
        if len(blocks[index].text) > _MAX_BYLINE_CHARS
    )
    return next(prose_indices, len(blocks))


def _count_byline_markers(elements: list[Element], first_block: Block) -> int | None:
    """Count the byline markers in a block, or return None if it is prose or a plain heading."""
    owner, text, link_chars = first_block
    if len(text) > _MAX_BYLINE_CHARS:
        return None
    n_markers = bool(_DATE.search(text)) + bool(_ATTRIBUTION_VERB.search(text))
    is_plain_heading = elements[owner].tag in HEADINGS and not n_markers
    is_prose = not (n_markers or link_chars) and (
        elements[owner].tag != "div" or text.endswith((".", "!", "?"))
    )
    return None if is_plain_heading or is_prose else n_markers + bool(link_chars)
