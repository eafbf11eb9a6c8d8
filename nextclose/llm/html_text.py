"""Extract the visible text of web pages, laid out as a text browser would render it."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from nextclose.llm.batches import apply_in_batches, python_strings
from nextclose.llm.corpus import clean_text
from nextclose.llm.html_styles import Cascade, MatchContext
from nextclose.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, build_tree

# Elements whose content a browser does not render.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
# Block elements with a margin (rendered as a blank line), and all elements that start a new line.
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | {"caption", "option", "tr"}
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_INDENT = _COLUMN_GAP = "  "
# Limits on table padding. Overflowing content shifts to the right and is never truncated.
MAX_COLUMN_WIDTH = 60
MAX_TABLE_WIDTH = 1000
MAX_SPAN = 100

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with all visible text of each page, in one pass without a shuffle.

    Block elements start a new line, and blank lines surround paragraphs, headings, lists and
    tables. List items get markers and indentation, and table cells are padded into columns.
    Hidden content is dropped: the head, scripts, comments, closed dialogs and details, and elements
    hidden by an attribute, an inline style or the page's stylesheets. Navigation and footers are
    visible, so they are kept. A hidden body is also kept, assuming a script would reveal it.

    Null, empty and fully hidden pages produce an empty string; malformed markup never raises. Rows
    are rendered independently, so duplicate rows get identical text and empty input produces an
    empty DataFrame.
    """
    return pages.withColumn(
        "text", apply_in_batches(_render_batch, clean_text(html), "string")
    )


def render(html: str) -> str:
    """Return the visible text of a single page."""
    root, stylesheets = build_tree(html)
    cascade, context, (body,) = Cascade(stylesheets), MatchContext(), root.children
    for element in root, body:
        _, context = cascade.resolve(element, context)
    return "\n".join(_PageRenderer(cascade).lines_of(body, _InheritedState(context)))


def _render_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(render, python_strings(pages)), pa.string())


class _InheritedState(NamedTuple):
    place: MatchContext
    is_visible: bool = True
    keeps_blanks: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    lines: list[str]
    columns: range
    alignment: str | None


class _TextBuffer:
    """Lines in the making. Breaks are only owed until text follows, so that margins collapse."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._owed = 1

    def owe(self, num_breaks: int) -> None:
        self._owed = max(self._owed, num_breaks)

    def line_break(self) -> None:
        self._owed += 1

    def write(self, text: str, keeps_blanks: bool = False) -> None:
        if keeps_blanks:
            first, *rest = text.split("\n")
            self._append(first)
            for line in rest:
                self.line_break()
                self._append(line)
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            follows_whitespace = self._owed or self._lines[-1][-1].endswith(" ")
            self._append(text.lstrip(" ") if follows_whitespace else text)

    def insert(self, lines: list[str], marker: str = "") -> None:
        """Append rendered lines, with ``marker`` before the first and a matching hanging indent."""
        indented = ("\n" + " " * len(marker)).join(lines)
        self.write(marker + indented if lines else "", keeps_blanks=True)

    def _append(self, text: str) -> None:
        if text:
            self._lines += ([] for _ in range(self._owed if self._lines else 1))
            self._lines[-1].append(text)
            self._owed = 0

    def finish(self) -> list[str]:
        lines = (
            "".join(parts).replace("\xa0", " ").rstrip(" ") for parts in self._lines
        )
        text = "\n".join(lines).strip("\n")
        return text.split("\n") if text else []


class _PageRenderer:
    """Renders the elements of a single page using its CSS rules."""

    def __init__(self, cascade: Cascade) -> None:
        self._cascade = cascade

    def lines_of(self, element: Element, state: _InheritedState) -> list[str]:
        """Render an element's content into a separate buffer and return the lines."""
        buffer = _TextBuffer()
        self._fill(buffer, element, state)
        return buffer.finish()

    def _shown(
        self, parent: Element, state: _InheritedState
    ) -> Iterator[tuple[Element | str, dict[str, str], _InheritedState]]:
        """Yield each child that affects layout, its style and the state its children inherit."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for index, child in enumerate(parent.children):
            if isinstance(child, str):
                if state.is_visible and not is_collapsed:
                    is_pre_start = index == 0 and parent.tag in _PREFORMATTED_TAGS
                    yield child.removeprefix("\n") if is_pre_start else child, {}, state
            elif child.tag not in _HIDDEN_TAGS and not (
                is_collapsed and child.tag != "summary"
            ):
                style, context = self._cascade.resolve(child, state.place)
                if _is_displayed(child, style):
                    yield child, style, _inherit_state(state, context, child.tag, style)

    def _fill(
        self, buffer: _TextBuffer, parent: Element, state: _InheritedState
    ) -> None:
        next_ordinal = _parse_int_attribute(parent, "start", 1)
        for child, style, child_state in self._shown(parent, state):
            if isinstance(child, str):
                buffer.write(child, state.keeps_blanks)
                continue
            num_breaks = _count_line_breaks(
                child.tag, style.get("display"), state.in_list
            )
            buffer.owe(num_breaks)
            if child.tag == "br":
                buffer.line_break()
            elif child.tag == "table":
                buffer.insert(self._table(child, child_state))
            elif child.tag == "li" and num_breaks:
                next_ordinal = _parse_int_attribute(child, "value", next_ordinal) + 1
                marker = f"{next_ordinal - 1}. " if parent.tag == "ol" else "* "
                buffer.insert(
                    self.lines_of(child, child_state._replace(in_list=True)), marker
                )
            elif child.tag in _INDENTED_TAGS and num_breaks:
                buffer.insert(self.lines_of(child, child_state), _INDENT)
            else:
                self._fill(buffer, child, child_state)
                if child.tag in CELLS:
                    buffer.write(" ")
            buffer.owe(num_breaks)

    def _table(self, table: Element, state: _InheritedState) -> list[str]:
        """Render a table, with its caption and misnested content above the rows as in browsers."""
        foster_parent, rows = Element("div"), []
        next_free_row: dict[int, int] = {}
        for row_index, (row, _, row_state) in enumerate(
            self._parts(table, {"tr"}, state, foster_parent)
        ):
            cells, col_index = [], 0
            for cell, style, cell_state in self._parts(
                row, CELLS, row_state, foster_parent
            ):
                while next_free_row.get(col_index, 0) > row_index:
                    col_index += 1
                colspan, rowspan = (
                    min(max(_parse_int_attribute(cell, attribute, 1), 1), MAX_SPAN)
                    for attribute in ("colspan", "rowspan")
                )
                columns = range(col_index, col_index := col_index + colspan)
                next_free_row |= dict.fromkeys(columns, row_index + rowspan)
                alignment = (
                    style.get("text-align") or cell.attributes.get("align", "").lower()
                )
                cells.append(_Cell(self.lines_of(cell, cell_state), columns, alignment))
            rows.append(cells)
        return [*self.lines_of(foster_parent, state), *_format_table(rows)]

    def _parts(
        self,
        parent: Element,
        tags: Iterable[str],
        state: _InheritedState,
        foster_parent: Element,
    ) -> Iterator[tuple[Element, dict[str, str], _InheritedState]]:
        """Yield rows or cells, recursing into wrappers. Add other content to ``foster_parent``."""
        for child, style, child_state in self._shown(parent, state):
            if isinstance(child, str) or child.tag in _LINE_BREAK_TAGS - {"tr", "form"}:
                foster_parent.children.append(child)
            elif child.tag in tags:
                yield child, style, child_state
            else:
                yield from self._parts(child, tags, child_state, foster_parent)


def _is_displayed(element: Element, style: dict[str, str]) -> bool:
    if "display" in style:
        return style["display"] != "none"
    is_closed = element.tag == "dialog" and "open" not in element.attributes
    return not is_closed and "hidden" not in element.attributes


def _inherit_state(
    state: _InheritedState, context: MatchContext, tag: str, style: dict[str, str]
) -> _InheritedState:
    if context is not state.place:
        state = state._replace(place=context)
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        state = state._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style or tag in _PREFORMATTED_TAGS:
        state = state._replace(
            keeps_blanks=style.get("white-space", "pre").startswith("pre")
        )
    return state


def _count_line_breaks(tag: str, display: str | None, in_list: bool) -> int:
    if display and display.startswith(("inline", "contents")) and tag != "table":
        return 0
    if tag in _BLANK_LINE_TAGS and not (in_list and tag in LISTS):
        return 2
    return int(
        tag in _LINE_BREAK_TAGS or display in ("block", "flex", "grid", "list-item")
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and _NUMBER.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    return sum(
        (east_asian_width(char) in "WF") + (not combining(char)) for char in line
    )


def _format_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padding each column to its widest cell up to the width limits."""
    cells_by_end = defaultdict(list)
    for cell in (cell for row in rows for cell in row if cell.lines):
        cells_by_end[cell.columns.stop].append(cell)
    offsets = [0]
    for end_col in range(1, max(cells_by_end, default=0) + 1):
        right_edges = (
            offsets[cell.columns.start]
            + min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            for cell in cells_by_end[end_col]
        )
        offset = max([offsets[-1], *(edge + len(_COLUMN_GAP) for edge in right_edges)])
        offsets.append(min(offset, MAX_TABLE_WIDTH))

    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        lines = [[] for _ in range(height)]
        line_ends = [-len(_COLUMN_GAP)] * height
        for cell in row:
            for line_index, line in enumerate(cell.lines):
                left = offsets[cell.columns.start]
                width = _display_width(line)
                padding = max(
                    offsets[cell.columns.stop] - len(_COLUMN_GAP) - left - width, 0
                )
                left += {"right": padding, "center": padding // 2}.get(
                    cell.alignment, 0
                )
                left = max(left, line_ends[line_index] + len(_COLUMN_GAP))
                lines[line_index].append(
                    " " * (left - max(line_ends[line_index], 0)) + line
                )
                line_ends[line_index] = left + width
        yield from map("".join, lines)
