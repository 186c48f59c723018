"""Extract the main text from web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decreasing
weight. A container's score is discounted by its link density. The highest-scoring container is selected, along
with any siblings that appear to continue the same content.

Names and structures that suggest boilerplate only down-weight their subtrees. An element is removed by name
alone only if the name strongly indicates boilerplate and the element has too little prose to override it.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from blockweir.llm.frames import text_or_empty
from blockweir.llm.page_tree import (
    HEADINGS,
    Block,
    BoilerplateLikelihood,
    Element,
    get_first_block_indices,
    parse_page,
    sum_subtrees,
    with_descendants,
)
from blockweir.llm.reader_comments import (
    find_comment_candidates,
    remove_comment_sections,
)
from blockweir.llm.workers import make_arrow_udf

# Fraction of a paragraph's score added to its container and each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_SENTENCE_SCORE = 2
_CONTENT_BONUS = 25
# Score multipliers for boilerplate names and candidate comments, and the prose score that overrides a STRONG name.
_NAME_WEIGHTS = {
    BoilerplateLikelihood.NONE: 1,
    BoilerplateLikelihood.SOME: 0.5,
    BoilerplateLikelihood.STRONG: 0.1,
}
_POST_WEIGHT = 0.1
_OVERRIDE_SCORE = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5

# Paragraph-level and text-flow elements, which are never treated as containers.
_FLOW_TAGS = HEADINGS | frozenset(
    "address blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_LANDMARK_TAGS = frozenset("article h1 main".split())
_LINK_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
_CONTENT_NAME = re.compile(
    r"(?<![a-z])(article|body|content|entry|main|post|story)(?![a-z])"
)
_COMMENTS_NAME = re.compile(r"comment|disqus|repl(y|ies)|respond")


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Extract the main text of each full HTML page into ``text_column``, one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to a single space.

    Null or empty pages, and pages without an article, produce an empty string. Markup may be malformed and of any
    length or nesting depth. Score ties resolve to the first container. Rows are processed independently without a
    shuffle, so duplicates are preserved and empty input returns no rows. Other columns pass through unchanged,
    including nulls. An existing ``text_column`` is overwritten.
    """
    extract_udf = make_arrow_udf(pages.sparkSession, _extract_main_text_batch, "string")
    return pages.withColumn(text_column, extract_udf(text_or_empty(html_column)))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_page(html)
    likelihoods, boilerplate = _classify_element_names(elements, blocks)
    blocks = remove_comment_sections(
        elements, _exclude_subtree_blocks(elements, blocks, boilerplate)
    )
    tree = _ScoredTree(elements, blocks, likelihoods)
    if max(tree.scores) <= 0:
        return ""
    best = tree.best_container()
    content = with_descendants(elements, {best, *tree.siblings_like(best)})
    noise = {i for i in content if elements[i].parent in content and tree.is_clutter(i)}
    return "\n".join(
        block.text
        for block in _exclude_subtree_blocks(elements, blocks, noise)
        if block.owner in content
    )


class _ScoredTree:
    def __init__(
        self,
        elements: list[Element],
        blocks: list[Block],
        likelihoods: list[BoilerplateLikelihood],
    ):
        self.elements, self.doubts = elements, likelihoods
        self.chars = sum_subtrees(
            elements, [(block.owner, len(block.text)) for block in blocks]
        )
        link_chars = sum_subtrees(
            elements, [(block.owner, block.link_chars) for block in blocks]
        )
        self.link_density = [
            links / max(chars, 1) for links, chars in zip(link_chars, self.chars)
        ]
        posts = find_comment_candidates(elements, blocks)
        self.posts = with_descendants(elements, set(posts))
        self.sure_posts = with_descendants(
            elements, {i for i in posts if posts[i] is BoilerplateLikelihood.STRONG}
        )

        containers = [0] * len(elements)
        weights = [1.0] * len(elements)
        for i, element in enumerate(elements):
            weights[i] = min(
                weights[element.parent],
                _POST_WEIGHT if i in posts else _NAME_WEIGHTS[likelihoods[i]],
            )
            containers[i] = (
                containers[element.parent] if element.tag in _FLOW_TAGS else i
            )
        raw_scores = [0.0] * len(elements)
        for block in blocks:
            i, block_score = (
                containers[block.owner],
                _score_block(block) * weights[block.owner],
            )
            for ancestor_weight in _ANCESTOR_WEIGHTS:
                raw_scores[i] += ancestor_weight * block_score
                if i == 0:
                    break
                i = containers[elements[i].parent]
        paragraph_containers = {containers[block.owner] for block in blocks}
        for i, element in enumerate(elements):
            is_content = (
                element.tag == "article"
                or i in paragraph_containers
                and _has_content_name(element)
            )
            raw_scores[i] += (
                _CONTENT_BONUS
                * weights[i]
                * (is_content and raw_scores[i] > 0 and i not in self.posts)
            )
        self.scores = [
            score * (1 - density)
            for score, density in zip(raw_scores, self.link_density)
        ]
        self.top = self.scores.index(max(self.scores))

    def best_container(self) -> int:
        """Return the top-scoring container, expanded to its enclosing article or else to wrappers that add no text."""
        best = i = self.top
        while i > 0 and self.elements[best].tag != "article":
            i = self.elements[i].parent
            if self.elements[i].tag == "article" or self.chars[i] == self.chars[best]:
                best = i
        return best

    def siblings_like(self, best: int) -> list[int]:
        """Return siblings of ``best`` that match its structure, score well, or are headings or standalone prose.

        An ``article`` has explicit boundaries, so only its title and siblings with the same tag and classes qualify.
        """
        target = self.elements[best]
        min_score = max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * self.scores[self.top]
        )
        parents = {element.parent for element in self.elements}

        def should_include(i: int, sibling: Element) -> bool:
            is_similar = (sibling.tag, sibling.classes) == (target.tag, target.classes)
            if (
                not self.chars[i]
                or self.link_density[i] >= _PROSE_LINK_DENSITY
                or self.is_clutter(i)
            ):
                return False
            if is_similar and (target.classes or target.tag == "section"):
                return True
            if target.tag == "article" or sibling.tag in HEADINGS:
                return sibling.tag in HEADINGS and (i < best or target.tag != "article")
            if (
                sibling.tag in _FLOW_TAGS
                or sibling.tag == "table"
                or is_similar
                and parents.isdisjoint([i, best])
            ):
                return target.parent > 0 or self.chars[i] >= _LONG_PARAGRAPH_CHARS
            return self.scores[i] >= min_score

        siblings = [
            i
            for i, el in enumerate(self.elements)
            if el.parent == target.parent and should_include(i, el)
        ]
        # Drop trailing headings, since the content they introduce was excluded.
        while (
            siblings
            and siblings[-1] > best
            and self.elements[siblings[-1]].tag in HEADINGS
        ):
            siblings.pop()
        return siblings

    def is_clutter(self, index: int) -> bool:
        """Check for a link list or reader comment. Comments are kept if the top-scoring element is inside one."""
        max_link_density = (
            _PROSE_LINK_DENSITY if self.doubts[index] else _MENU_LINK_DENSITY
        )
        is_menu = (
            self.elements[index].tag in _LINK_CONTAINER_TAGS
            and self.link_density[index] > max_link_density
        )
        return is_menu or index in self.sure_posts and self.top not in self.sure_posts


def _score_block(block: Block) -> float:
    """Score a block: one point as a base, one per comma and one per 100 characters. Fragments and links score less."""
    chars = len(block.text) - block.link_chars
    if block.link_chars > _MENU_LINK_DENSITY * len(block.text):
        return 0.0
    commas = sum(map(block.text.count, ",，、،"))
    return min(chars / _FULL_PARAGRAPH_CHARS, 1) * (1 + commas) + chars / 100


def _has_content_name(element: Element) -> bool:
    return (
        element.tag in ("article", "main")
        or _CONTENT_NAME.search(element.names) is not None
    )


def _classify_element_names(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[BoilerplateLikelihood], set[int]]:
    """Return each element's name-based boilerplate likelihood and the indices of the elements to exclude.

    Article headers and page-level wrappers get a likelihood of NONE. An id that repeats the words of the
    element's heading is an anchor, and is ignored as a boilerplate signal if prose follows.
    """
    prose_scores = sum_subtrees(
        elements,
        ((b.owner, _score_block(b)) for b in blocks if elements[b.owner].tag == "p"),
    )
    landmark_counts = sum_subtrees(
        elements, ((i, 1) for i, el in enumerate(elements) if el.tag in _LANDMARK_TAGS)
    )
    h1_counts = sum_subtrees(
        elements, ((i, 1) for i, el in enumerate(elements) if el.tag == "h1")
    )
    in_article = with_descendants(
        elements, {i for i, el in enumerate(elements) if el.tag == "article"}
    )
    first_block_indices = get_first_block_indices(elements, blocks)

    def is_anchor(i: int) -> bool:
        owner, text, _ = blocks[first_block_indices[i]]
        has_heading = elements[owner].tag in HEADINGS and (
            owner == i or prose_scores[i] > _SENTENCE_SCORE
        )
        return has_heading and all(
            word in text.lower() for word in elements[i].id_words
        )

    likelihoods = [BoilerplateLikelihood.NONE] * len(elements)
    boilerplate = set()
    for i in first_block_indices:
        element = elements[i]
        if not (level := max(element.class_doubt, element.id_doubt)):
            continue
        is_comments = (
            level is BoilerplateLikelihood.STRONG
            and _COMMENTS_NAME.search(element.names)
            and not h1_counts[i]
        )
        is_article_header = i in in_article and (
            element.tag == "header" or "header" in element.names
        )
        if is_comments:
            boilerplate.add(i)
        elif not (
            landmark_counts[i]
            and (is_article_header or prose_scores[i] > prose_scores[0] / 2)
        ):
            likelihoods[i] = element.class_doubt if is_anchor(i) else level
            if (
                likelihoods[i] is BoilerplateLikelihood.STRONG
                and prose_scores[i] < _OVERRIDE_SCORE
            ):
                boilerplate.add(i)
    return likelihoods, boilerplate


def _exclude_subtree_blocks(
    elements: list[Element], blocks: list[Block], roots: set[int]
) -> list[Block]:
    excluded = with_descendants(elements, roots)
    return [block for block in blocks if block.owner not in excluded]


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())
