"""Generate and evaluate candidate CSS selectors for pages whose markup has changed."""

from __future__ import annotations

import re

import pyarrow as pa

from shelfline.schemas import CARD_FIELDS
from shelfline.sources.markup import Element, Page
from shelfline.sources.pages import CUT_OFF, Layout, extract_field_value

_PLAIN_NAME = re.compile(r"[\w-]+")
_SEMANTIC_ATTRIBUTE = re.compile(r"itemprop|role|data-[\w-]+")
_STRING_LIST_TYPE = pa.list_(pa.string())

CANDIDATE_CARD_TYPE = pa.struct(
    {
        **dict.fromkeys([*CARD_FIELDS, "error"], pa.string()),
        "trials": pa.list_(
            pa.struct(
                {
                    "selectors": _STRING_LIST_TYPE,
                    "text": pa.string(),
                    "link": pa.string(),
                }
            )
        ),
    }
)
_CANDIDATE_FRAME_TYPE = pa.struct(
    {
        "containers": _STRING_LIST_TYPE,
        "cards": _STRING_LIST_TYPE,
        "keys": _STRING_LIST_TYPE,
    }
)
CANDIDATE_PART_TYPE = pa.struct(
    {"card": CANDIDATE_CARD_TYPE, "frame": _CANDIDATE_FRAME_TYPE}
)


def _build_candidate_selectors(element: Element) -> list[str]:
    """Build selectors that combine the element's tag with one class or semantic attribute."""
    tag = element.tag
    classes = tag.attributes.get("class", "").split()
    selectors = [
        f"{tag.name}.{name}" for name in classes if _PLAIN_NAME.fullmatch(name)
    ]
    for name, value in tag.attributes.items():
        if _SEMANTIC_ATTRIBUTE.fullmatch(name):
            is_identifier = _PLAIN_NAME.fullmatch(value) and not value.isdigit()
            selectors.append(
                f"{tag.name}[{name}='{value}']"
                if is_identifier
                else f"{tag.name}[{name}]"
            )
    return selectors


def _find_first_matches(page: Page, scope: Element) -> dict[Element, list[str]]:
    """Map elements in ``scope`` to the candidate selectors for which they are the first match."""
    first_matches: dict[str, Element] = {}
    candidates = {scope: _build_candidate_selectors(scope)}
    for element in page.inside(scope):
        element_selectors = candidates[element] = _build_candidate_selectors(element)
        tag, parent_selectors = element.tag.name, candidates[element.parent] or [
            element.parent.tag.name
        ]
        nested_selectors = [
            f"{parent} > {child}"
            for parent in parent_selectors
            if parent
            for child in (tag, *element_selectors)
        ]
        for selector in (tag, *element_selectors, *nested_selectors):
            first_matches.setdefault(selector, element)
    selectors_by_element: dict[Element, list[str]] = {}
    for selector, element in first_matches.items():
        selectors_by_element.setdefault(element, []).append(selector)
    return selectors_by_element


def try_field_selectors(layout: Layout, page: Page, card: Element) -> dict:
    """Return a card's fields and, in ``trials``, candidate selectors with their text and link.

    Text is omitted for elements already matched by a text field. No candidates are generated if
    all of the shop's configured fields match.
    """
    if card.cut_off:
        return {"error": CUT_OFF}
    elements = {name: layout.element(page, card, name) for name in CARD_FIELDS}
    fields = {
        name: element and extract_field_value(page, element, name)
        for name, element in elements.items()
    }
    if all(elements[name] for name in layout.selectors.keys() & CARD_FIELDS):
        return fields | {"trials": []}
    matched_elements = {element for name, element in elements.items() if name != "href"}
    candidates = [
        (
            selectors,
            None if element in matched_elements else page.text(element),
            extract_field_value(page, element, "href"),
        )
        for element, selectors in (
            {card: [":scope"]} | _find_first_matches(page, card)
        ).items()
    ]
    return fields | {"trials": candidates}


def _find_candidate_frames(page: Page) -> list[dict]:
    """Find candidate (container, card) pairs on a page where no cards matched.

    Each child of a candidate container that contains a link yields the selectors for both elements,
    plus the child's links and texts as product match ``keys``.
    """
    containers = _find_first_matches(page, page.root)
    candidates = []
    for child in page.inside(page.root):
        if child.parent in containers and not child.cut_off:
            subtree = [child, *page.inside(child)]
            if links := {
                extract_field_value(page, element, "href") for element in subtree
            } - {None}:
                match_keys = links | {
                    page.text(element) for element in subtree if element.own_text
                }
                card_selectors = _build_candidate_selectors(child) or [child.tag.name]
                candidates.append(
                    {
                        "containers": containers[child.parent],
                        "cards": card_selectors,
                        "keys": match_keys,
                    }
                )
    return candidates


def try_page(layout: Layout, page: Page) -> list[dict]:
    """Return each ``card`` with its candidates, or each candidate ``frame`` if no cards match."""
    if cards := layout.cards(page):
        return [{"card": try_field_selectors(layout, page, card)} for card in cards]
    return [{"frame": frame} for frame in _find_candidate_frames(page)]
