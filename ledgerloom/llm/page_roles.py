"""Classify page elements as content or boilerplate from their HTML markup.

Entropy cannot distinguish reader comments or rotating ads from an article, since all of them vary between
pages, and it has no baseline on a single-page site. Declared roles and position cover those cases.
"""

import re
from collections import Counter

from ledgerloom.llm.dom import FLOW_TAGS, TextBlock, Element

UNDECLARED, CONTENT, FURNITURE = range(3)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select svg canvas audio video object template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar header masthead footer sidebar widget
    cookie cookies consent gdpr notice popup modal newsletter subscribe signup login share sharing social related
    comment comments replies""".split()
)
# A class or id containing one of these words, such as 'has-sidebar', describes a property rather than a role.
_MODIFIERS = frozenset("has with without no tag category".split())
_BODY_CONTENT_TAGS = FLOW_TAGS | {"ul", "ol", "dl"}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_set_apart(attributes: dict[str, str]) -> bool:
    """Return whether an inline element is hidden or an ad, and so excluded from the surrounding text."""
    return _is_hidden(attributes) or not _extract_name_words(attributes).isdisjoint(
        _ADVERT_WORDS
    )


def get_declared_roles(elements: list[Element], blocks: list[TextBlock]) -> list[int]:
    """Return each element's role. If declared content has non-link text, the rest is boilerplate (``FURNITURE``)."""
    has_title = [False] * len(elements)
    contains_content = [False] * len(elements)
    for index in range(len(elements) - 1, 0, -1):
        element = elements[index]
        has_title[index] |= element.tag == "h1"
        contains_content[index] |= _is_content(element) and (
            element.tag != "article" or has_title[index]
        )
        has_title[element.parent] |= has_title[index]
        contains_content[element.parent] |= contains_content[index]

    roles = [UNDECLARED]
    for index, element in enumerate(elements[1:], start=1):
        parent_role = roles[element.parent]
        markers = _find_boilerplate_markers(element)
        is_content_header = (
            parent_role == CONTENT and has_title[index] and markers == {"header"}
        )
        if parent_role == FURNITURE or (
            markers and not contains_content[index] and not is_content_header
        ):
            roles.append(FURNITURE)
        else:
            roles.append(CONTENT if _is_content(element) else parent_role)
    if any(
        roles[block.element] == CONTENT and block.link_chars < len(block.text)
        for block in blocks
    ):
        return [role if role == CONTENT else FURNITURE for role in roles]
    return roles


def find_article_span(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Return the blocks from the title to the end of the article, excluding unmarked comments that follow it.

    A *container* is an ``<article>``, or otherwise an element that holds paragraphs and lists. The article consists
    of the container with the most non-link text, those with at least half as much, and any that share their DOM paths.
    """
    containers = [0]
    path_ids = [0]
    path_id_lookup = {}
    for index, element in enumerate(elements[1:], start=1):
        parent_container = containers[element.parent]
        containers.append(
            parent_container
            if element.tag in _BODY_CONTENT_TAGS
            or elements[parent_container].tag == "article"
            else index
        )
        path_ids.append(
            path_id_lookup.setdefault((path_ids[element.parent], element.name), index)
        )
    text_lengths = Counter()
    for block in blocks:
        text_lengths[containers[block.element]] += len(block.text) - block.link_chars
    max_length = max(text_lengths.values())
    article_path_ids = {
        path_ids[container]
        for container, length in text_lengths.items()
        if 2 * length >= max_length
    }

    in_article = []
    for index, element in enumerate(elements):
        in_article.append(
            (index in text_lengths and path_ids[index] in article_path_ids)
            or (index > 0 and in_article[element.parent])
        )
    article_indices = [i for i, block in enumerate(blocks) if in_article[block.element]]
    title_indices = (
        i
        for i in range(article_indices[-1] + 1)
        if elements[blocks[i].element].tag == "h1"
    )
    return blocks[
        min(next(title_indices, 0), article_indices[0]) : article_indices[-1] + 1
    ]


def _is_content(element: Element) -> bool:
    names = {
        element.tag,
        element.attributes.get("role"),
        element.attributes.get("itemprop"),
    }
    return not names.isdisjoint(("article", "main", "articleBody"))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    words_per_name = (
        {word.lower() for word in _WORD_PATTERN.findall(name)} for name in names
    )
    return {
        word for words in words_per_name if not words & _MODIFIERS for word in words
    }


def _find_boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & _BOILERPLATE_TAGS
    attributes = element.attributes
    if attributes:
        markers |= {attributes.get("role", "").lower()} & _BOILERPLATE_ROLES
        markers |= _extract_name_words(attributes) & _BOILERPLATE_WORDS
        if _is_hidden(attributes):
            markers.add("hidden")
    return markers
