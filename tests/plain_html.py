"""Slow reference card parser built on the stdlib HTML parser, used to verify the production one."""

import re
from html.parser import HTMLParser

from shelfline.schemas import CARD_FIELDS
from tests.tables import read_rows


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children, self.closed = [], False

    def elements(self):
        return [child for child in self.children if isinstance(child, Node)]

    def descendants(self):
        return [
            node for child in self.elements() for node in (child, *child.descendants())
        ]

    def text(self):
        parts = [
            child if isinstance(child, str) else child.text() for child in self.children
        ]
        return " " if self.tag == "br" else "".join(parts)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Node("", {}, None)
        self.stack = [self.root]
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        node = Node(
            tag,
            {name: value or "" for name, value in reversed(attributes)},
            self.stack[-1],
        )
        self.stack[-1].children.append(node)
        if tag not in ("br", "img", "meta", "source", "input", "hr", "link"):
            self.stack.append(node)

    def handle_endtag(self, tag):
        while any(node.tag == tag for node in self.stack):
            node = self.stack.pop()
            node.closed = True
            if node.tag == tag:
                break

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            self.stack[-1].children.append(data)


def _matches_selector(node, selector):
    if selector.startswith("."):
        return selector[1:] in node.attributes.get("class", "").split()
    if selector.startswith("["):
        name, operator, expected = re.fullmatch(
            r"\[([\w-]+)(\W?=)?'?(.*?)'?\]", selector
        ).groups()
        pattern = {None: "{}", "=": r"\A{}\Z", "^=": r"\A{}", "*=": "{}"}[
            operator
        ].format(re.escape(expected))
        return name in node.attributes and re.search(pattern, node.attributes[name])
    if selector.startswith(":own"):
        return selector[6:-2] in next(
            (child for child in node.children if isinstance(child, str)), ""
        )
    if selector == ":first-of-type":
        return node is next(
            sibling for sibling in node.parent.elements() if sibling.tag == node.tag
        )
    return node.tag == selector


def select(scope, selector):
    if selector == ":scope":
        return [scope]
    matches, get_candidates = [scope], Node.descendants
    for token in re.findall(r"(?:'[^']*'|\S)+", selector):
        if token != ">":
            simple_selectors = re.findall(r"\[.*?\]|:own\(.*?\)|[.:]?[\w-]+", token)
            matches = [
                node
                for ancestor in matches
                for node in get_candidates(ancestor)
                if all(_matches_selector(node, part) for part in simple_selectors)
            ]
        get_candidates = Node.elements if token == ">" else Node.descendants
    unique_matches = set(matches)
    return [node for node in scope.descendants() if node in unique_matches]


def _find_field_node(card, selectors, field):
    if field not in selectors:
        return None
    parent_field = selectors[field]["inside_field"]
    scope = _find_field_node(card, selectors, parent_field) if parent_field else card
    return scope and next(iter(select(scope, selectors[field]["selector"])), None)


def _extract_fields(card, selectors):
    if not card.closed:
        return {**dict.fromkeys(CARD_FIELDS), "error": "cut_off"}
    nodes = {field: _find_field_node(card, selectors, field) for field in CARD_FIELDS}
    texts = {
        field: node and " ".join(node.text().split()) for field, node in nodes.items()
    }
    return {
        **texts,
        "href": nodes["href"] and nodes["href"].attributes.get("href"),
        "error": None,
    }


def reference_page_cards(data_dir):
    """Return the cards parsed from all landed pages, each with its page's columns."""
    selector_rows = read_rows(data_dir, "shop_selectors")
    cards = []
    for page in read_rows(data_dir, "landed_pages"):
        selectors = {
            row["field_name"]: row
            for row in selector_rows
            if row["shop"] == page["shop"]
        }
        scopes = [TreeBuilder(page.pop("html") or "").root] if selectors else []
        if "container" in selectors:
            scopes = select(scopes[0], selectors["container"]["selector"])[:1]
        card_nodes = [
            node
            for scope in scopes
            for node in select(scope, selectors["card"]["selector"])
        ]
        cards += [
            {**page, "ordinal": ordinal, **_extract_fields(node, selectors)}
            for ordinal, node in enumerate(card_nodes, 1)
        ]
    return cards
