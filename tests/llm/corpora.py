"""Small test corpora. All texts, addresses, numbers and insults are synthetic."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(seed, words):
    """Generate sentences and lines of random words. Different seeds produce dissimilar texts."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri ven dor ül é ß pa gu".split()
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(word + rng.choice(separators) for word in random_words).strip()


def documents(spark, texts, sources=("web",)):
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "a\x00b \u00a0 c\u2028d\x85e \x1c f",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "𝔘nicode 😀 İstanbul ΟΔΟΣ e\u0301 日本語のテキスト",
    "la " * 40,
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "row key node class size rank part lot plan fields found measures kept score".split()
CONFLICTING_COLUMNS += "spans shard slot position copies target root token_ids decoded count _salt a.b".split()


def make_edge_case_documents(spark, long_words=60_000):
    """Build documents with nulls, empty and long texts, duplicate rows and IDs, and name collisions."""
    rows = [
        (i, text, "en", "web", 1)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(1, long_words)])
    ]
    rows += [(20, prose(2, 50) + " ann@example.com", None, None, None)] * 3
    rows += [(21, prose(3, 50), "de", "news", 2), (21, prose(4, 50), "de", "news", 2)]
    rows += [(None, prose(5, 50), "fr", "", 3), (None, None, None, None, None)]
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS] + [
        "map('k', 1) AS tags"
    ]
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def normalize_rows(rows):
    return sorted(map(repr, rows))


def assert_passes_through(result, docs, replaced_columns=()):
    """Assert that ``result`` preserves all input rows and columns, ignoring ``replaced_columns``."""
    columns = [f"`{name}`" for name in docs.columns if name not in replaced_columns]
    assert len(set(result.columns)) == len(result.columns)
    assert normalize_rows(result.select(columns).collect()) == normalize_rows(
        docs.select(columns).collect()
    )
