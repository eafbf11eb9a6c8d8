"""Merkle tree document fingerprints: equal roots mean equal texts, differing branches locate edits.

A document is split into sections, and a section into paragraphs (a line plus its trailing line
breaks). A section ends at a blank line, before a Markdown heading, and after roughly every fourth
paragraph, depending on its digest. Because the boundaries are content-defined, an insertion leaves
all other sections unchanged. The leaves are a paragraph's sentences, so edits can be localized even
in a text without line breaks.

A fingerprint is the serialized tree, so two can be compared without their source documents. Each
node is serialized as ``<digest>:<code points>``, followed by its children::

    <root>/<section>|<paragraph>,<sentence>,<sentence>|<paragraph>,<sentence>/<section>|...
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, substring_index
from pyspark.sql.pandas.types import from_arrow_type

from nextclose.llm.batches import python_strings
from nextclose.llm.corpus import clean_text
from nextclose.session import ship_package

_PARAGRAPH = re.compile(r"[^\n]+(?:\n[\r\n]*)?|\n[\r\n]*")
# A sentence ends at terminal punctuation plus whitespace (optional after full-width punctuation).
_SENTENCE = re.compile(r"(?!\Z)(?:[^.!?。！？]++|[.!?]++(?!\s))*+[.!?。！？]*+\s*+")
_HEADING = re.compile(r"#{1,6} ")
_LENGTH = re.compile(r":([0-9]+)")
_SECTION_BOUNDARY_DIGITS = "0123"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _TreeLevel(NamedTuple):
    """Serialization format of a tree level: digest length and the separator before each child."""

    name: str
    digits: int
    separator: str


_DOCUMENTS = _TreeLevel("document", 64, "/")
_SECTIONS = _TreeLevel("section", 16, "|")
_PARAGRAPHS = _TreeLevel("paragraph", 16, ",")
# A short digest suffices: only sentences in differing paragraphs are compared, and by length too.
_SENTENCE_DIGITS = 10

# Node used when building a tree: (full digest, length, serialized subtree).
_Node = tuple[str, int, str]
# Node used when diffing trees: (start offset, end offset, serialized subtree).
_Branch = tuple[int, int, str]


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` and ``root`` columns for each full text, in one pass without a shuffle.

    Null text is treated as empty and has a root but no branches. Identical texts, including
    duplicate rows, get identical fingerprints. Empty input produces an empty DataFrame.
    """
    fingerprinted = docs.withColumn("fingerprint", fingerprint(text))
    return fingerprinted.withColumn("root", substring_index("fingerprint", ":", 1))


def fingerprint(text: str = "text") -> Column:
    """Compute the fingerprint of each value in a text column."""
    return _apply_row_udf(_fingerprint, pa.string(), clean_text(text))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of both texts' code points that are in shared sentences, from 0 to 1.

    Equal roots score 1, as do two empty texts. The result is null if either fingerprint is null.
    """
    return _apply_row_udf(_fingerprint_similarity, pa.float64(), first, second)


def changed_spans(old: Column | str, new: Column | str) -> Column:
    """Return the spans found only in the new text, as end-exclusive code point offsets.

    Swap the arguments to get deletions. Moving a sentence changes the root but is not reported
    as a change. The result is null if either fingerprint is null.
    """
    return _apply_row_udf(_changed_spans, _SPANS, old, new)


def _apply_row_udf(
    func: Callable[..., Any], return_type: pa.DataType, *text_cols: Column | str
) -> Column:
    """Apply ``func`` row by row as an Arrow UDF. All such UDFs in a query share a Python worker."""

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*map(python_strings, columns))
        return pa.array(
            [None if None in row else func(*row) for row in rows], return_type
        )

    ship_package(SparkSession.active())
    return arrow_udf(apply, from_arrow_type(return_type))(*text_cols)


def _fingerprint(text: str) -> str:
    sections = [
        _parent_node(_SECTIONS, paragraphs) for paragraphs in _split_sections(text)
    ]
    return _parent_node(_DOCUMENTS, sections)[2]


def _leaf_node(sentence: str) -> _Node:
    digest = sha256(b"sentence:" + sentence.encode()).hexdigest()
    return digest, len(sentence), f"{digest[:_SENTENCE_DIGITS]}:{len(sentence)}"


def _parent_node(level: _TreeLevel, children: list[_Node]) -> _Node:
    """Build a parent node, hashing in the level name to prevent collisions across levels."""
    digests, lengths, subtrees = zip(*children) if children else ((), (), ())
    digest = sha256(f"{level.name}:{''.join(digests)}".encode()).hexdigest()
    length = sum(lengths)
    return (
        digest,
        length,
        level.separator.join([f"{digest[: level.digits]}:{length}", *subtrees]),
    )


def _split_sections(text: str) -> Iterator[list[_Node]]:
    """Yield the paragraph nodes of each section."""
    section, at_boundary = [], False
    for paragraph in _PARAGRAPH.findall(text):
        if section and (at_boundary or _HEADING.match(paragraph)):
            yield section
            section = []
        node = digest, _, _ = _parent_node(
            _PARAGRAPHS, list(map(_leaf_node, _SENTENCE.findall(paragraph)))
        )
        section.append(node)
        at_boundary = (
            digest[-1] in _SECTION_BOUNDARY_DIGITS or paragraph.count("\n") > 1
        )
    if section:
        yield section


def _parse_root(serialized: str) -> _Branch:
    return (
        0,
        int(serialized.partition(_DOCUMENTS.separator)[0].partition(":")[2]),
        serialized,
    )


def _parse_children(branches: list[_Branch], level: _TreeLevel) -> list[_Branch]:
    children = []
    for start, _, subtree in branches:
        for child in subtree.split(level.separator)[1:]:
            children.append(
                (start, start := start + int(_LENGTH.search(child)[1]), child)
            )
    return children


def _unmatched_branches(
    branches: list[_Branch], candidates: list[_Branch]
) -> list[_Branch]:
    """Return the branches with no match in ``candidates``, using each candidate at most once."""
    remaining = Counter([subtree for _, _, subtree in candidates])
    unmatched = []
    for branch in branches:
        if remaining.get(subtree := branch[2]):
            remaining[subtree] -= 1
        else:
            unmatched.append(branch)
    return unmatched


def _find_new_sentences(old_root: _Branch, new_root: _Branch) -> list[_Branch]:
    """Find added sentences by diffing the trees top-down, expanding only branches that differ."""
    old, new = [old_root], [new_root]
    for level in (_DOCUMENTS, _SECTIONS, _PARAGRAPHS):
        old, new = _parse_children(
            _unmatched_branches(old, new), level
        ), _parse_children(_unmatched_branches(new, old), level)
    return _unmatched_branches(new, old)


def _fingerprint_similarity(first: str, second: str) -> float:
    if first == second:
        return 1.0
    old, new = _parse_root(first), _parse_root(second)
    shared_length = new[1] - sum(
        end - start for start, end, _ in _find_new_sentences(old, new)
    )
    return 2 * shared_length / (old[1] + new[1])


def _changed_spans(old: str, new: str) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for start, end, _ in _find_new_sentences(_parse_root(old), _parse_root(new)):
        if spans and spans[-1]["end"] == start:
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
    return spans
