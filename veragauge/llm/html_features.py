"""Extract textual and structural features of text blocks for the boilerplate classifier."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from veragauge.llm.html_blocks import (
    HEADING_TAGS,
    TextBlock,
    Element,
    Page,
    SectionType,
)

_ROOT_TAGS = ("", "html", "body")
_PROSE_TAGS = set("blockquote p pre".split())
_RECORD_TAGS = set("article div li".split())
_LIST_TAGS = set("dd dl dt li ol ul".split())
_SENTENCE_ENDS = tuple('.!?…。"”')
# Phrases typical of notices, adverts and comment forms.
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|cookies|log in|newsletter|privacy policy|read more"
    r"|reply|share this|sign in|sign up|sponsored|subscribe|terms of)\b",
    re.IGNORECASE,
)
# Captions that introduce comments, teasers and adverts.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? )?comments?|replies|responses|leave a \w+|advertisement|sponsored"
    r"|related(?: articles| posts| stories)?|most (?:read|popular)|you (?:may|might) also like)"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"(?:©|copyright (?:©|\(c\)|\d{4})).{0,200}", re.IGNORECASE
)
_MAX_BOILERPLATE_LENGTH = 200
_MAX_LABEL_LENGTH = 60
_SATURATION_LENGTH = 400
# Weight of a block's text length in the scores of its container and successive ancestors.
_ANCESTOR_WEIGHTS = (1, 0.55, 0.3)
_HEADLINE_FACTOR = 8


class BlockFeatures(NamedTuple):
    """A block's feature values, each in [0, 1], or the corresponding classifier weights."""

    constant: float
    length: float
    link_share: float
    ends_sentence: float
    is_prose: float
    is_heading: float
    is_headline: float
    stock_phrase: float
    in_record: float
    in_body_text: float
    in_content: float
    in_furniture: float


def extract_block_features(page: Page) -> list[BlockFeatures]:
    """Compute the features of each text block in a page."""
    title, elements, blocks = page
    content = _collect_descendants(
        elements,
        (e for e in elements if e.part in (SectionType.ARTICLE, SectionType.CONTENT)),
    )
    boilerplate = _find_boilerplate(page, content)
    headline = _find_headline(
        title, [block for block in blocks if block.element not in boilerplate]
    )
    boilerplate |= _collect_descendants(
        elements, _find_captioned_containers(elements, blocks, headline)
    )
    candidates = [block for block in blocks if block.element not in boilerplate]
    records = _collect_descendants(
        elements, _find_repeated_records(elements, candidates, headline)
    )
    candidates = [block for block in candidates if block.element not in records]
    body_elements = _collect_descendants(
        elements, _find_body_containers(elements, candidates, headline)
    )
    return [
        BlockFeatures(
            constant=1,
            length=min(math.log(len(block.text), _SATURATION_LENGTH), 1),
            link_share=block.link_share,
            ends_sentence=block.text.endswith(_SENTENCE_ENDS),
            is_prose=block.element.tag in _PROSE_TAGS,
            is_heading=block.element.tag in HEADING_TAGS,
            is_headline=block is headline,
            stock_phrase=len(block.text) <= _MAX_BOILERPLATE_LENGTH
            and bool(_BOILERPLATE_PHRASE_PATTERN.search(block.text)),
            in_record=block.element in records,
            in_body_text=block.element in body_elements,
            in_content=block.element in content,
            in_furniture=block.element in boilerplate
            or (block.element not in content and _is_copyright_line(block)),
        )
        for block in blocks
    ]


def _collect_descendants(
    elements: list[Element], roots: Iterable[Element]
) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _collect_ancestors(
    elements: Iterable[Element], ancestors: set[Element] | None = None
) -> set[Element]:
    """Return ``elements`` and all their ancestors, extending a previous result in place if given."""
    ancestors = set() if ancestors is None else ancestors
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _non_link_length(block: TextBlock) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_copyright_line(block: TextBlock) -> bool:
    return block.element.tag not in _PROSE_TAGS and bool(
        _COPYRIGHT_LINE_PATTERN.fullmatch(block.text)
    )


def _find_first_block_indices(
    blocks: list[TextBlock], indices: Iterable[int]
) -> dict[Element, int]:
    """Map each element with text to the first of ``indices`` whose block is in its subtree."""
    first_idx = {}
    for idx in indices:
        element = blocks[idx].element
        while element and element not in first_idx:
            first_idx[element], element = idx, element.parent
    return first_idx


def _sum_subtree_text_lengths(
    elements: list[Element], blocks: list[TextBlock]
) -> Counter:
    totals = Counter()
    for block in blocks:
        totals[block.element] += _non_link_length(block)
    for element in reversed(elements):
        if element in totals and element.parent:
            totals[element.parent] += totals[element]
    return totals


def _find_boilerplate(page: Page, content: set[Element]) -> set[Element]:
    """Return the elements whose markup indicates boilerplate, excluding an article's own headline."""
    title, elements, blocks = page
    text_lengths = _sum_subtree_text_lengths(elements, blocks)
    main_ancestors = _collect_ancestors(e for e in elements if e.tag == "main")
    title_block = _find_headline(
        title, [block for block in blocks if block.element.tag in HEADING_TAGS]
    )
    headlines = [e for e in elements if e.tag == "h1"] + (
        [title_block.element] if title_block else []
    )
    headline_ancestors = _collect_ancestors(headlines)
    article_ancestors = _collect_ancestors(
        e
        for e in headline_ancestors
        if e.part in (SectionType.ARTICLE, SectionType.CONTENT)
    )
    boilerplate_ancestors = _collect_ancestors(
        e for e in elements if e.part is SectionType.FURNITURE
    )

    def is_page_wrapper(element: Element) -> bool:
        has_most_text = 2 * text_lengths[element] > text_lengths[elements[0]]
        has_all_text = text_lengths[element] == text_lengths[elements[0]]
        return (
            element in main_ancestors
            or element in article_ancestors
            or (has_most_text and element in headline_ancestors)
            or (has_all_text and element in boilerplate_ancestors)
        )

    paragraph_parents = (
        {e.parent for e in elements if e.tag == "p"}
        - boilerplate_ancestors
        - article_ancestors
    )

    def is_article_header(header: Element) -> bool:
        has_sibling_paragraphs = (
            header.parent in paragraph_parents and header.parent.tag not in _ROOT_TAGS
        )
        return header in content or has_sibling_paragraphs

    boilerplate = _collect_descendants(
        elements,
        (
            element
            for element in elements
            if element.part is SectionType.FURNITURE
            or (element.part is SectionType.HEADER and not is_article_header(element))
            or (
                element.part is SectionType.LIKELY_FURNITURE
                and not is_page_wrapper(element)
            )
        ),
    )
    headers = _collect_descendants(
        elements,
        (element for element in elements if element.part is SectionType.HEADER),
    )
    return boilerplate | {
        element for element in headers if element.tag not in HEADING_TAGS
    }


def _find_headline(title: str, blocks: list[TextBlock]) -> TextBlock | None:
    """Return the block that best matches the page title, falling back to the last ``h1``."""

    def title_match_length(block: TextBlock) -> int:
        if block.link_share > 0.5 and block.element.tag not in HEADING_TAGS:
            return 0
        if block.text.startswith(title):
            return len(title)
        return (
            len(block.text)
            if block.element.tag in HEADING_TAGS and block.text in title
            else 0
        )

    best = max(blocks, key=title_match_length, default=None)
    if best and 3 * title_match_length(best) > len(title):
        return best
    return next(
        (block for block in reversed(blocks) if block.element.tag == "h1"), None
    )


def _find_captioned_containers(
    elements: list[Element], blocks: list[TextBlock], headline: TextBlock | None
) -> list[Element]:
    """Return containers that start with a caption such as "3 comments" and lack the headline."""
    articles = [element for element in elements if element.part is SectionType.ARTICLE]
    excluded = _collect_ancestors([headline.element] if headline else articles)
    containers = []
    for block in blocks:
        container = block.element.parent
        if container and container.tag not in _ROOT_TAGS and container not in excluded:
            containers += (
                [container]
                if _BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text)
                else []
            )
        _collect_ancestors([block.element], excluded)
    return containers


def _find_repeated_records(
    elements: list[Element], blocks: list[TextBlock], headline: TextBlock | None
) -> list[Element]:
    """Return repeated siblings after the lead paragraph that each start with a label (name or link).

    This layout is typical of comments and teasers, whereas article sections start with headings.
    """
    indices = range(len(blocks))
    sibling_groups = defaultdict(list)
    first_idx = _find_first_block_indices(blocks, indices)
    last_idx = _find_first_block_indices(blocks, reversed(indices))

    def starts_with_label(element: Element) -> bool:
        label = blocks[first_idx[element]]
        body = blocks[last_idx[element]]
        is_name = (
            label.element.tag not in HEADING_TAGS
            and len(label.text) <= _MAX_LABEL_LENGTH
        )
        signatures = {
            (block.element.tag, block.element.classes) for block in (label, body)
        }
        return len(signatures) > 1 and (is_name or label.link_share > 0.5)

    for element in elements:
        if element.tag in _RECORD_TAGS and element in first_idx:
            sibling_groups[element.parent, element.tag, element.classes].append(element)
    headline_idx = next((idx for idx in indices if blocks[idx] is headline), 0)
    lead_idx = next(
        (
            idx
            for idx in indices[headline_idx:]
            if blocks[idx].element.tag not in HEADING_TAGS
        ),
        0,
    )
    groups = (
        group
        for group in sibling_groups.values()
        if len(group) > 1 and first_idx[group[0]] > lead_idx
    )
    return [
        element
        for group in groups
        if all(map(starts_with_label, group))
        for element in group
    ]


def _find_body_containers(
    elements: list[Element], blocks: list[TextBlock], headline: TextBlock | None
) -> list[Element]:
    """Return the body text container and its siblings with the same tag and classes.

    Selects the article with the most text, falling back to the element with the most text in its
    nearest descendants. In both cases, a candidate containing the headline gets a score boost.
    Articles that lack the headline and start with a linked heading are teasers for other pages and
    are not counted as articles.
    """
    text_lengths = _sum_subtree_text_lengths(elements, blocks)
    first_idx = _find_first_block_indices(blocks, range(len(blocks)))
    headline_ancestors = _collect_ancestors(
        [headline.element] if headline else elements
    )

    def is_teaser(article: Element) -> bool:
        first_block = blocks[first_idx[article]]
        has_linked_heading = (
            first_block.element.tag in HEADING_TAGS and first_block.link_share > 0.5
        )
        return has_linked_heading and article not in headline_ancestors

    articles = (
        e
        for e, length in text_lengths.items()
        if e.part is SectionType.ARTICLE and length
    )
    scores = Counter(
        {
            article: text_lengths[article]
            for article in articles
            if not is_teaser(article)
        }
    )
    for block in () if scores else blocks:
        container = block.element
        if container.tag in HEADING_TAGS:
            continue
        while container.tag in _PROSE_TAGS or container.tag in _LIST_TAGS:
            container = container.parent.box
        for weight in _ANCESTOR_WEIGHTS:
            # An element with a single block is effectively a paragraph, so it is not scored.
            if (
                text_lengths[container] > _non_link_length(block)
                or container is not block.element
            ):
                scores[container] += weight * _non_link_length(block)
            if not container.parent:
                break
            container = container.parent.box
    if not scores:
        return elements[:1]

    headline_container = headline and headline.element
    while headline_container and not scores[headline_container]:
        headline_container = headline_container.parent
    if headline_container and headline_container.tag not in _ROOT_TAGS:
        scores[headline_container] *= _HEADLINE_FACTOR
    best = max(scores, key=scores.get)
    if best.part is SectionType.ARTICLE or not (best.classes or best.tag == "section"):
        return [best]
    sibling_key = best.parent, best.tag, best.classes
    return [e for e in elements if (e.parent, e.tag, e.classes) == sibling_key]
