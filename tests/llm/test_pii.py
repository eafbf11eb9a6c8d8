"""Test PII handling against reference regexes and hand-computed disclosures. All PII is synthetic."""

import math
import random
import re
from collections import defaultdict
from dataclasses import replace
from unittest.mock import Mock

import pytest

import corpus_pipeline
from nextclose.llm import pii, queries
from nextclose.llm.pii import (
    RedactionPolicy,
    detect_pii,
    find_revealing_terms,
    redact_pii,
)
from nextclose.operators.columns import derive
from tests.llm.corpora import assert_passes_through, documents, make_edge_case_documents


def passes_luhn(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def collect_texts(docs):
    return [row.text for row in docs.orderBy("doc_id").collect()]


def test_detected_entities_match_reference_patterns(spark):
    fragments = [
        "a@b.c",
        "_",
        "x",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) ",
        "010",
        "7",
        "256",
    ]
    fragments += ["10.0.0.1", "0000000000001.", "4111 1111 1111 1111", "é😀", "\n", "٣"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    detected_df = detect_pii(documents(spark, texts))
    seen_kinds = set()
    for row in detected_df.collect():
        entities = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "term"
        ]
        assert sorted(entities) == sorted(reference_spans(row.text)), row.text
        seen_kinds |= {kind for kind, _, _ in entities}
    assert seen_kinds == set(REFERENCE_RULES)


DISCLOSURE_TEXTS = [
    "the Zürichberg clinic wrote to ann@example.com about quorvex",
    "the note for ANN@example.com names zürichberg, the clinic and quorvex",
    "ann@example.com got the quorvex " + "filler " * 12 + "in Zürichberg",
    "only once: bob@example.com likes xylophones",
    "only once: bob@example.com likes xylophones",
    *(f"the clinic in zürich is number {i}" for i in range(35)),
]


@pytest.mark.parametrize(
    "policy", [RedactionPolicy(), RedactionPolicy(max_broadcast_rows=0)]
)
def test_generalizes_or_redacts_revealing_terms(spark, policy):
    policy = replace(policy, max_disclosure=0.8)
    assert collect_texts(redact_pii(documents(spark, DISCLOSURE_TEXTS), policy)) == [
        "the zür* clinic wrote to [EMAIL] about [REDACTED]",
        "the note for [EMAIL] names zür*, the clinic and [REDACTED]",
        "[EMAIL] got the [REDACTED] " + "filler " * 12 + "in zür*",
        *["only once: [EMAIL] likes xylophones"] * 2,
        *DISCLOSURE_TEXTS[5:],
    ]


@pytest.mark.parametrize("gap", [" ", "\n", " \t  \xa0 "])
def test_disclosure_is_mutual_information_over_information_content(spark, gap):
    texts = [text.replace(" ", gap) for text in DISCLOSURE_TEXTS]
    terms_df = find_revealing_terms(
        documents(spark, texts), RedactionPolicy(max_disclosure=0.01)
    )
    # The email address appears in 3 of 40 documents. These values are P(address | term).
    conditional_probs = {"quorvex": 3 / 3, "zürichberg": 3 / 3, "the": 3 / 38}
    expected = {
        term: math.log(p / (3 / 40)) / -math.log(3 / 40)
        for term, p in conditional_probs.items()
    }
    assert {row.term: row.disclosure for row in terms_df.collect()} == pytest.approx(
        expected
    )


def test_redacts_revealing_term_regardless_of_distance_from_entity(spark):
    pii_texts = [
        f"Dear Quorvex, {'filler ' * num_words}yours ann@example.com"
        for num_words in (50, 5000)
    ]
    clean_texts = [f"Dear filler {i}, yours" for i in range(30)]
    expected = [
        f"Dear [REDACTED], {'filler ' * num_words}yours [EMAIL]"
        for num_words in (50, 5000)
    ]
    assert (
        collect_texts(redact_pii(documents(spark, pii_texts + clean_texts)))
        == expected + clean_texts
    )


def reference_disclosures(texts, policy):
    """Compute disclosure scores by brute force over all co-occurring entity-term pairs, without pruning."""
    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    unmasked_terms = set()
    terms_by_doc = [set(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    for doc_id, text in enumerate(texts):
        masked_text = text
        for kind, start, end in reference_spans(text):
            value = text[start:end].lower()
            normalized_value = (
                re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value
            )
            docs_by_entity[kind, normalized_value].add(doc_id)
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        if masked_text != text:
            unmasked_terms.update(re.findall(r"[^\W_]+", masked_text.lower()))
        for term in terms_by_doc[doc_id]:
            docs_by_term[term].add(doc_id)
    max_scores = defaultdict(float)
    for entity_docs in docs_by_entity.values():
        information_content = math.log(len(texts) / len(entity_docs))
        for term in unmasked_terms & set().union(
            *(terms_by_doc[doc_id] for doc_id in entity_docs)
        ):
            shared_docs = entity_docs & docs_by_term[term]
            if (
                information_content
                and len({texts[doc_id] for doc_id in shared_docs}) >= policy.min_texts
            ):
                disclosure = (
                    1
                    + math.log(len(shared_docs) / len(docs_by_term[term]))
                    / information_content
                )
                max_scores[term] = max(max_scores[term], disclosure)
    return {
        term: value
        for term, value in max_scores.items()
        if value >= policy.max_disclosure
    }


@pytest.mark.parametrize(
    "policy",
    [RedactionPolicy(), RedactionPolicy(0.6, min_texts=3, max_broadcast_rows=0)],
)
def test_disclosure_scores_match_brute_force(spark, policy):
    rng, texts = random.Random(3), []
    for _ in range(300):
        words = [f"word{int(rng.paretovariate(0.5))}" for _ in range(60)]
        for person in {int(rng.paretovariate(0.6)) for _ in range(rng.randint(0, 2))}:
            words += [f"p{person}@example.com", f"10.0.0.{person}"][: rng.randint(1, 2)]
            words += rng.sample(
                [f"p{person}", f"town{person // 2}", f"trade{person}"], 2
            )
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += texts[:20]
    docs = documents(spark, texts)
    actual = find_revealing_terms(
        docs.union(docs.where("doc_id < 10")), policy
    ).collect()
    expected = reference_disclosures(texts + texts[:10], policy)
    assert len(actual) == len(expected) > 20
    assert {row.term: row.disclosure for row in actual} == pytest.approx(expected)


def test_scores_long_address_lists_without_truncation(spark):
    addresses = " ".join(f"member{i}@example.com" for i in range(10_000))
    texts = [
        f"quorvex {version} {'filler ' * 20}{addresses}" for version in ("old", "new")
    ]
    terms_df = find_revealing_terms(documents(spark, texts + ["filler"] * 10))
    assert [(row.term, row.disclosure) for row in terms_df.collect()] == [
        ("quorvex", 1)
    ]


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    materialize_spy = Mock(wraps=pii.materialize)
    monkeypatch.setattr(pii, "materialize", materialize_spy)
    step_dfs = [redact_pii(documents(spark, DISCLOSURE_TEXTS))] + [
        call.args[0] for call in materialize_spy.mock_calls
    ]
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    assert len(step_dfs) > 5 and not re.search("Python|Arrow|Pandas", plans)


def test_redacts_listed_names_and_revealing_terms_corpus_wide_when_enabled(spark):
    texts = [
        "Dr. Vex gave quorvex",
        "quorvex by dr. vex",
        "more quorvex",
        "Dr. Vexing",
        *"abcdef",
    ]
    policy = RedactionPolicy(max_disclosure=0.7, names=["Dr. Vex"], everywhere=True)
    expected = [
        "[NAME] gave [REDACTED]",
        "[REDACTED] by [NAME]",
        "more [REDACTED]",
        *texts[3:],
    ]
    assert collect_texts(redact_pii(documents(spark, texts), policy)) == expected


def test_query_and_pipeline_detect_terms_in_documents_without_entities(spark, tmp_path):
    # P(address | term) = 2/3 and P(address) = 2/203, giving a disclosure score of 0.91.
    term_only_text = "| " + "".join(
        f"{'é😀|ü|| ' * num_words}Quorvex,\n" for num_words in range(70)
    )
    texts = [
        "quorvex ann@example.com",
        "ann@example.com, quorvex",
        term_only_text,
        *["filler"] * 200,
    ]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = ",".join(
        "term:{}:{}".format(*match.span())
        for match in re.finditer("Quorvex", term_only_text)
    )
    rows = sorted(queries.personal_data_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows[2:]] == [expected_spans, *[""] * 200]
    redacted_texts = collect_texts(
        corpus_pipeline.sanitise_personal_data(spark, docs, "unused")
    )
    assert redacted_texts[2:] == [
        term_only_text.replace("Quorvex", "[REDACTED]"),
        *texts[3:],
    ]


def test_handles_overlapping_spans_many_spans_and_long_character_runs(spark):
    cases = {
        "é 10.0.0.1@example.com é": "é [EMAIL] é",
        "+1 555 0100 22@example.com!": "[PHONE][EMAIL]!",
        "ü 10.0.0.1 " * 20_000: "ü [IP] " * 20_000,
        "a" * 300_000 + " @": None,
        "1" * 300_000: None,
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    expected = [redacted or original for original, redacted in cases.items()]
    assert collect_texts(redact_pii(documents(spark, cases))) == expected


def test_preserves_columns_of_edge_case_rows_and_handles_empty_input(spark):
    docs = make_edge_case_documents(spark)
    expected_df = derive(docs, text="replace(text, 'ann@example.com', '[EMAIL]')")
    redacted_df = redact_pii(docs)
    assert redacted_df.columns == docs.columns
    assert_passes_through(redacted_df, expected_df)
    assert detect_pii(docs.limit(0)).count() == 0
