"""Parse HTML into an element tree, handling implied tags, stray tags and raw text like a browser."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Tag names grouped by their role in the HTML standard's parsing and rendering rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu dir".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
BLOCKS = HEADINGS.union(
    LISTS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split(),
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_SCOPE = CELLS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})
_ITEM_SCOPE = (_SCOPE | BLOCKS) - {"address", "div", "p"}
_INLINE_SCOPE = _SCOPE | BLOCKS

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "a": ({"a"}, _INLINE_SCOPE),
    "option": ({"option"}, _INLINE_SCOPE),
    "optgroup": ({"option", "optgroup"}, _INLINE_SCOPE),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, (_TABLE_PARTS, _TABLE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
}
# Elements nested beyond this depth become siblings, as in browsers; no text is lost.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes and children (elements and text nodes)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def build_tree(html: str) -> tuple[Element, list[str]]:
    """Parse HTML, however malformed, into (root, stylesheets). The body is the root's only child."""
    stack = _OpenElementStack()
    stylesheets = []
    position = 0
    html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    while markup := _MARKUP.search(html, position):
        stack.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, name, attributes = markup.groups()
        if not name:
            continue
        tag = name.lower()
        if is_end_tag:
            stack.end(tag)
        elif stack.start(tag, attributes) and tag in _RAW_TEXT_END:
            raw_text = html[
                position : _RAW_TEXT_END[tag].search(html, position).start()
            ]
            position += len(raw_text)
            stack.add_text(raw_text, has_references=tag == "textarea")
            if stack.is_in_screen_sheet():
                stylesheets.append(raw_text)
    stack.add_text(html[position:])
    return stack.root, stylesheets


class _OpenElementStack:
    """The stack of open elements, from the body to the current element."""

    def __init__(self) -> None:
        self._path = [Element("body")]
        self._tags = ["body"]
        self.root = Element("html", children=[*self._path])

    def is_in_screen_sheet(self) -> bool:
        """Return whether the current element is a stylesheet that applies to all screens."""
        if self._tags[-1] != "style" or "template" in self._tags:
            return False
        media_queries = self._path[-1].attributes.get("media", "").lower().split(",")
        return any(query.strip() in ("", "all", "screen") for query in media_queries)

    def add_text(self, text: str, has_references: bool = True) -> None:
        if has_references and "&" in text:
            # Truncate decimal character references, since int() rejects thousands of digits.
            text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        if text:
            self._path[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> bool:
        """Handle a start tag and return whether its element stays open."""
        pairs = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        element = Element(tag, {name.lower(): "".join(value) for name, *value in pairs})
        # These three elements are always implied. Head content is hidden wherever it appears.
        if tag in ("html", "head", "body"):
            if implied := {"html": self.root, "body": self._path[0]}.get(tag):
                implied.attributes = element.attributes | implied.attributes
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag], outermost=True)
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in CELLS and self._find({"tr"}, _TABLE_SCOPE) is None:
            self._open(Element("tr"))
        is_self_closing = attributes.endswith("/") and not {"svg", "math"}.isdisjoint(
            [tag, *self._tags]
        )
        if tag in _VOID_TAGS or is_self_closing:
            self._path[-1].children.append(element)
            return False
        self._open(element)
        return True

    def end(self, tag: str) -> None:
        """Handle an end tag. Tags other than ``br`` and ``p`` are ignored if not open in scope."""
        if tag == "br" or tag == "p" and self._find({"p"}, _SCOPE) is None:
            self._path[-1].children.append(Element(tag))
        elif tag in _TABLE_PARTS or tag in _TABLE_SCOPE:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        elif tag in _INLINE_SCOPE:
            self._close({tag}, _SCOPE | LISTS if tag == "li" else _SCOPE)
        else:
            self._close({tag}, _INLINE_SCOPE)

    def _open(self, element: Element) -> None:
        del self._path[MAX_DEPTH:], self._tags[MAX_DEPTH:]
        self._path[-1].children.append(element)
        self._path.append(element)
        self._tags.append(element.tag)

    def _find(
        self, tags: set[str], scope: set[str], outermost: bool = False
    ) -> int | None:
        match_depth = None
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in tags:
                match_depth = depth
            if self._tags[depth] in scope or match_depth and not outermost:
                break
        return match_depth

    def _close(self, tags: set[str], scope: set[str], outermost: bool = False) -> None:
        if depth := self._find(tags, scope, outermost):
            del self._path[depth:], self._tags[depth:]
