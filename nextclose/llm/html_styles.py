"""CSS cascade resolution for the few properties that affect a page's visible text.

Supports type, class, id and attribute selectors, with child and descendant combinators.
Rules that depend on anything else, such as ``:hover``, siblings or viewport width, are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from nextclose.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)[^;!]*(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(
    r"""([.#][\w-]++)|([\w-]++)|\[([\w-]++)(?:(=)["']?([^\]"']*+)["']?)?\]"""
)
_COMPOUND_SELECTOR = re.compile(
    rf"\s*+(?P<combinator>>?)\s*+(?P<tests>(?:\*|{_SIMPLE_SELECTOR.pattern})++)"
)
_UNIVERSAL_SELECTOR = "*"
# Specificity is (inline style, ids, class and attribute selectors, type selectors).
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort in ascending order of cascade precedence."""

    is_important: bool
    specificity: tuple[int, ...]
    order: tuple[int, int]
    name: str
    value: str


@dataclass(eq=False)
class _SelectorTrieNode:
    """A trie node for a selector prefix, holding the declarations of selectors that end here.

    ``onward`` indexes child nodes by the combinator and one simple selector of the next compound
    selector, then by its full set of simple selectors.
    """

    declared: list[_Declaration] = field(default_factory=list)
    onward: dict[tuple[str, str], dict[frozenset[str], _SelectorTrieNode]] = field(
        default_factory=dict
    )


class MatchContext(NamedTuple):
    """The selector prefixes matched by an element's ancestors and by its direct parent."""

    ancestors: frozenset[_SelectorTrieNode] = frozenset()
    parent: frozenset[_SelectorTrieNode] = frozenset()


class Cascade:
    """Matches a page's stylesheet rules top-down without backtracking."""

    def __init__(self, stylesheets: Iterable[str]) -> None:
        self._start = _SelectorTrieNode()
        for rule_index, (selectors, body) in enumerate(_parse_rules(stylesheets)):
            if _DECLARATION.search(body.lower()):
                for selector in _supported_selectors(selectors):
                    self._add(selector, body, rule_index)

    def resolve(
        self, element: Element, context: MatchContext
    ) -> tuple[dict[str, str], MatchContext]:
        """Return the element's cascaded style and the match context for its children."""
        declarations = []
        if self._start.onward:
            matched = list(self._matches(_element_selectors(element), context))
            declarations += (decl for node in matched for decl in node.declared)
            partial_matches = frozenset(node for node in matched if node.onward)
            context = MatchContext(context.ancestors | partial_matches, partial_matches)
        if "style" in element.attributes:
            declarations += _parse_declarations(
                element.attributes["style"], _INLINE_SPECIFICITY, 0
            )
        return {decl.name: decl.value for decl in sorted(declarations)}, context

    def _matches(
        self, selectors: set[str], context: MatchContext
    ) -> Iterator[_SelectorTrieNode]:
        for combinator, nodes in ("", (self._start, *context.ancestors)), (
            ">",
            context.parent,
        ):
            for node in nodes:
                for selector in selectors:
                    children = node.onward.get((combinator, selector), {})
                    yield from (
                        child
                        for required, child in children.items()
                        if required <= selectors
                    )

    def _add(self, selector: str, body: str, rule_index: int) -> None:
        node, kinds = self._start, ""
        for compound in _COMPOUND_SELECTOR.finditer(selector):
            simple_selectors = [
                _normalize_selector(*groups)
                for groups in _SIMPLE_SELECTOR.findall(compound["tests"])
            ]
            kinds += "".join(
                simple[0] if simple[0] in "#.[" else "<" for simple in simple_selectors
            )
            children = node.onward.setdefault(
                (compound["combinator"], [_UNIVERSAL_SELECTOR, *simple_selectors][-1]),
                {},
            )
            node = children.setdefault(frozenset(simple_selectors), _SelectorTrieNode())
        specificity = (
            0,
            kinds.count("#"),
            kinds.count(".") + kinds.count("["),
            kinds.count("<"),
        )
        ranked = sorted(
            [*node.declared, *_parse_declarations(body, specificity, rule_index)]
        )
        node.declared = list({decl.name: decl for decl in ranked}.values())


def _parse_rules(stylesheets: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield each top-level rule's selectors and body, skipping rules nested in e.g. ``@media``."""
    for stylesheet in stylesheets:
        parts = re.split(r"([{}])", _COMMENT.sub("", stylesheet))
        depth = 0
        for before, brace, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if brace == "{" and depth == 0:
                yield before.rpartition(";")[2], after
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _supported_selectors(selectors: str) -> Iterator[str]:
    """Yield the supported selectors in a list. Commas inside parentheses are not separators."""
    depth = 0
    for selector in map(str.strip, selectors.split(",")):
        end = 0
        while compound := _COMPOUND_SELECTOR.match(selector, end):
            end = compound.end()
        if depth == 0 and 0 < end == len(selector):
            yield selector
        depth += selector.count("(") - selector.count(")")


def _parse_declarations(
    body: str, specificity: tuple[int, ...], rule_index: int
) -> Iterator[_Declaration]:
    for index, (name, value, important) in enumerate(
        _DECLARATION.findall(body.lower())
    ):
        yield _Declaration(
            bool(important), specificity, (rule_index, index), name, value
        )


def _normalize_selector(
    class_or_id: str, tag: str, attribute: str, equals: str, value: str
) -> str:
    """Normalize a simple selector to the format used by :func:`_element_selectors`."""
    return class_or_id or tag.lower() or f"[{attribute.lower()}{equals}{value}]"


def _element_selectors(element: Element) -> set[str]:
    """Return all simple selectors that match the element."""
    attributes = element.attributes
    return {
        _UNIVERSAL_SELECTOR,
        element.tag,
        f"#{attributes.get('id', '')}",
        *(f".{name}" for name in attributes.get("class", "").split()),
        *(f"[{name}]" for name in attributes),
        *(f"[{name}={value}]" for name, value in attributes.items()),
    }
