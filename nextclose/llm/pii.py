"""Information-theoretic PII redaction using only Spark SQL functions.

Regexes detect the protected entities: e-mail and IP addresses, card and phone numbers, and any
names listed in the policy. Masking an entity is not enough if a co-occurring word identifies it.
Following Sánchez and Batet (2016), corpus statistics measure how much each term t discloses about
each entity c::

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

The score is 0 for an unrelated term and 1 for one that only occurs with the entity. A term that
meets the threshold is replaced by its generalisation if that scores below the threshold, and is
redacted otherwise. Probabilities use document frequencies, and co-occurrence is document-level.
Candidate terms are the words left after masking in any text that contains an entity.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from nextclose.functions.scalars import literal
from nextclose.llm.corpus import column, unique_column_name, row_key, clean_text
from nextclose.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    adaptive_lookup,
)
from nextclose.session import task_count
from nextclose.sources.storage import materialize

# Each pattern finds leftmost, non-overlapping matches. Possessive quantifiers and lookbehinds do
# not change the matches; they keep time and stack usage linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_LETTER}++"
_PASSAGE = rf"{_TERM}(?:[^\p{{L}}\p{{M}}\p{{N}}]++{_TERM}){{0,63}}+"
# Cheap checks that rule out texts which cannot match the corresponding pattern.
_PREFILTERS = {
    "email": "contains(text, '@')",
    "ip": "has_digit",
    "card": "has_digit",
    "phone": "has_digit AND contains(text, '+')",
}
_DIGITS = "regexp_extract_all(value, '[0-9]', 0)"
_LUHN_SUM = f"""aggregate(
    transform(reverse({_DIGITS}), (d, i) -> if(i % 2 = 0, int(d), 2 * int(d) - if(d > '4', 9, 0))),
    0, (total, d) -> total + d)"""
_IS_VALID = f"""CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> (try_cast(part AS INT) <= 255) IS TRUE)
    WHEN 'card' THEN size({_DIGITS}) BETWEEN 16 AND 19 AND {_LUHN_SUM} % 10 = 0
    WHEN 'phone' THEN size({_DIGITS}) BETWEEN 8 AND 15
    ELSE true END"""
_SPAN_COLUMNS = ("row", "kind", "start", "end", "first_byte", "end_byte")


def first_letters(term: Column) -> Column:
    """Apply the default generalisation: three characters plus ``*``, e.g. postcode ``941*``."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for protected entities and how much a term may disclose about them.

    Attributes:
        max_disclosure: Terms that disclose at least this fraction of an entity's information
            content are redacted.
        min_texts: Minimum number of distinct texts in which a term must co-occur with an entity.
            A single text, even if duplicated, is not evidence of an association.
        names: Additional entities, such as people or diagnoses, matched as whole words and
            case-insensitively.
        generalise: Maps a lower-case term to a broader form, or to null if there is none.
        everywhere: Whether to also redact revealing terms in texts that mention no entity.
        max_broadcast_rows: Maximum row count for broadcasting a table. Larger tables are shuffled.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    names: Sequence[str] = ()
    generalise: Callable[[Column], Column] = first_letters
    everywhere: bool = False
    max_broadcast_rows: int = MAX_BROADCAST_ROWS


def detect_pii(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of all entities and revealing terms in each text, ordered by start.

    A span has a ``kind`` (a key of ``PATTERNS``, ``name`` or ``term``), a ``start`` and ``end`` in
    code points (end exclusive) and its ``replacement``. Spans of different kinds may overlap. Null
    and empty texts have no spans. Duplicate rows get equal spans. Empty input gives empty output.
    """
    joined, spans_col = _with_spans(docs, policy, doc_id, text)
    public_spans = transform(
        spans_col, lambda span: span.dropFields("first_byte", "end_byte", "covered")
    )
    return joined.withColumn("spans", coalesce(public_spans, array())).drop(spans_col)


def redact_pii(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace the spans found by :func:`detect_pii`; no row or column is added or dropped.

    An entity becomes ``[EMAIL]``, ``[IP]``, ``[CARD]``, ``[PHONE]`` or ``[NAME]``. A term becomes
    its generalisation or ``[REDACTED]``. Texts without spans, including nulls, are unchanged.
    """
    joined, spans_col = _with_spans(docs, policy, doc_id, text)
    redacted = when(
        isnotnull(spans_col), _replace_spans(clean_text(text), col(spans_col))
    )
    return joined.withColumn(text, redacted.otherwise(column(text))).drop(spans_col)


def find_revealing_terms(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each ``term`` to redact with its ``disclosure`` and ``replacement``, for review."""
    texts = _select_keyed_texts(docs, doc_id, text)
    return _find_revealing_terms(texts, _find_mentions(texts, policy), policy)


def _select_keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        row_key(doc_id, text).alias("row"), clean_text(text).alias("text")
    )


def _with_spans(
    docs: DataFrame, policy: RedactionPolicy, doc_id: str, text: str
) -> tuple[DataFrame, str]:
    """Add a column of spans (null if none); return the DataFrame and the column's name."""
    texts = _select_keyed_texts(docs, doc_id, text)
    mentions = _find_mentions(texts, policy)
    term_spans = _find_term_spans(
        texts, mentions, _find_revealing_terms(texts, mentions, policy), policy
    )
    entity_spans = mentions.selectExpr(
        *_SPAN_COLUMNS, "concat('[', upper(kind), ']') AS replacement"
    )
    ordered_spans = _with_span_order(entity_spans.unionByName(term_spans))
    spans = materialize(
        ordered_spans.where("kind != 'term' OR end_byte > covered"), "spans"
    )

    key_col = unique_column_name(docs, "row")
    spans_col = unique_column_name(docs, "found")
    spans_by_row = _collect_spans(spans).toDF(key_col, spans_col)
    if spans.count() <= policy.max_broadcast_rows:
        spans_by_row = broadcast(spans_by_row)
    return (
        docs.withColumn(key_col, row_key(doc_id, text))
        .join(spans_by_row, key_col, "left")
        .drop(key_col),
        spans_col,
    )


def _with_span_order(spans: DataFrame) -> DataFrame:
    """Add each span's rank in its row (``place``) and the max preceding end byte (``covered``)."""
    span_window = Window.partitionBy("row").orderBy("start", desc("end"), "kind")
    max_previous_end = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumns(
        {
            "covered": coalesce(max_previous_end, lit(0)),
            "place": row_number().over(span_window),
        }
    )


def _collect_spans(ordered_spans: DataFrame) -> DataFrame:
    span = struct(
        "start", "end", "kind", "replacement", "first_byte", "end_byte", "covered"
    )
    span_array = sort_array(collect_list(struct("place", span.alias("span"))))["span"]
    return ordered_spans.groupBy("row").agg(span_array.alias("spans"))


def _semi_join_texts(
    texts: DataFrame, rows: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    row_keys = materialize(rows.select("row").distinct(), "rows")
    return texts.join(
        broadcast_if_small(row_keys, policy.max_broadcast_rows), "row", "left_semi"
    )


def _matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per match with its offsets, ``value`` and input row count (``repeats``).

    A pattern's matches and the gaps between them cover the whole text, so cumulative sums of their
    lengths give the offsets.
    """
    match_columns, match_structs = {}, []
    for kind, pattern in zip(patterns, map(literal, patterns.values())):
        prefilter = _PREFILTERS.get(kind, "true")
        match_columns[kind] = expr(
            f"if({prefilter}, regexp_extract_all(text, {pattern}, 0), array())"
        )
        segments = f"""transform(array(split(text, {pattern})), gaps -> transform(`{kind}`,
            (value, i) -> named_struct(
                'value', value,
                'chars', length(gaps[i]) + length(value),
                'bytes', octet_length(gaps[i]) + octet_length(value))))[0]"""
        match_structs.append(
            f"('{kind}' AS kind, if(size(`{kind}`) > 0, {segments}, NULL) AS pieces)"
        )
    matches = (
        texts.withColumn("has_digit", col("text").rlike("[0-9]"))
        .withColumns(match_columns)
        .selectExpr("row", f"inline(array({', '.join(match_structs)}))")
        .selectExpr("row", "kind", "posexplode(pieces) AS (number, piece)")
        .select("row", "kind", "number", "piece.*")
    )
    # Repartition by row so that deduplication and the cumulative sums share one shuffle.
    deduplicated = (
        matches.repartition("row")
        .groupBy(matches.columns)
        .agg(count("*").alias("repeats"))
    )
    match_window = Window.partitionBy("row", "kind").orderBy("number")
    with_end_offsets = deduplicated.withColumns(
        {
            "end": F.sum("chars").over(match_window),
            "end_byte": F.sum("bytes").over(match_window),
        }
    )
    return _with_start_offsets(with_end_offsets)


def _with_start_offsets(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "*",
        "end - length(value) AS start",
        "end_byte - octet_length(value) AS first_byte",
    )


def _find_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    patterns = dict(PATTERNS)
    if names := sorted(filter(None, policy.names), key=len, reverse=True):
        escaped_names = "|".join(
            r"\Q" + name.replace(r"\E", r"\E\\E\Q") + r"\E" for name in names
        )
        patterns["name"] = f"(?iu)(?<!{_LETTER})(?:{escaped_names})(?!{_LETTER})"
    valid_matches = _matches(texts, patterns).where(_IS_VALID)
    canonical_value = (
        f"if(kind IN ('card', 'phone'), array_join({_DIGITS}, ''), lower(value))"
    )
    entity_hash = f"xxhash64(kind, {canonical_value}) AS entity"
    return materialize(
        valid_matches.selectExpr(*_SPAN_COLUMNS, entity_hash, "repeats"), "mentions"
    )


def _extract_terms(text: str) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))


def _hash_form(word: Column, is_generalised: bool) -> Column:
    """Hash a term or generalisation into the ``form`` key used to count it."""
    return xxhash64(word, lit(is_generalised))


def _extract_forms(text: str, policy: RedactionPolicy) -> Column:
    """Return the distinct hashes of a text's terms and their generalisations."""

    def hash_term_forms(term: Column) -> Column:
        return array(_hash_form(term, False), _hash_form(policy.generalise(term), True))

    return array_distinct(flatten(transform(_extract_terms(text), hash_term_forms)))


def _find_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    risky_forms = materialize(_compute_disclosures(texts, mentions, policy), "risky")
    risky_forms = broadcast_if_small(risky_forms, policy.max_broadcast_rows)
    terms = _unmasked_terms(texts, mentions, policy)
    generalised = policy.generalise(col("term"))
    revealing_terms = terms.withColumn("form", _hash_form(col("term"), False)).join(
        risky_forms, "form"
    )
    revealing_terms = revealing_terms.distinct().withColumn(
        "general", _hash_form(generalised, True)
    )
    unsafe_flags = risky_forms.select(
        col("form").alias("general"), lit(True).alias("is_unsafe")
    )
    flagged_terms = adaptive_lookup(
        revealing_terms,
        unsafe_flags,
        "general",
        "form",
        "left",
        policy.max_broadcast_rows,
    )
    replacement = coalesce(when(isnull("is_unsafe"), generalised), lit("[REDACTED]"))
    term_replacements = flagged_terms.select(
        "term", "disclosure", replacement.alias("replacement")
    )
    return materialize(term_replacements, "terms")


def _unmasked_terms(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """For each text with entities, return every distinct ``term`` outside the entity spans."""
    mask_spans = _collect_spans(
        _with_span_order(mentions.withColumn("replacement", lit(" ")))
    )
    if mentions.count() <= policy.max_broadcast_rows:
        mask_spans = broadcast(mask_spans)
    masked_texts = texts.join(mask_spans, "row").select(
        _replace_spans(col("text"), col("spans")).alias("rest")
    )
    return masked_texts.select(explode(_extract_terms("rest")).alias("term"))


def _recurring_entities(mentions: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return (``entity``, ``row``) pairs for entities in at least ``min_texts`` distinct texts.

    ``with_entity`` holds the entity's document frequency. Entities that occur in exactly the same
    rows have identical disclosure scores, so only one representative is kept. Versions of a list
    of thousands of addresses then cost no more than a single address.
    """
    entity_rows = mentions.select("entity", "row", "repeats").distinct()
    entity_stats = entity_rows.groupBy("entity").agg(
        F.sum("repeats").alias("with_entity"),
        count_distinct("row.text_hash").alias("texts"),
        bit_xor(xxhash64("row")).alias("rows_hash"),
    )
    entity_groups = entity_stats.where(col("texts") >= policy.min_texts).groupBy(
        "rows_hash", "with_entity"
    )
    entities = materialize(
        entity_groups.agg(F.min("entity").alias("entity")).drop("rows_hash"), "entities"
    )
    rows = adaptive_lookup(
        entity_rows, entities, "entity", "row", "inner", policy.max_broadcast_rows
    )
    return materialize(rows.drop("repeats"), "recurring")


def _form_document_frequencies(
    texts: DataFrame, cooccurring_forms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Compute the document frequency (``with_form``) of each candidate ``form``.

    Candidates are forms that appear at least ``min_texts`` times in ``cooccurring_forms``.
    """
    frequent_forms = (
        cooccurring_forms.groupBy("form")
        .count()
        .where(col("count") >= policy.min_texts)
    )
    candidates = materialize(frequent_forms.select("form"), "candidates")
    # Filter before aggregating if the candidates fit in a broadcast; otherwise aggregate first.
    occurrences = texts.select(explode(_extract_forms("text", policy)).alias("form"))
    doc_frequency = count("*").alias("with_form")
    if candidates.count() <= policy.max_broadcast_rows:
        occurrences = occurrences.join(broadcast(candidates), "form", "left_semi")
        return occurrences.groupBy("form").agg(doc_frequency)
    return occurrences.groupBy("form").agg(doc_frequency).join(candidates, "form")


def _compute_disclosures(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each ``form`` whose maximum ``disclosure`` across entities meets the threshold."""
    information_content = -log(col("with_entity") / max(texts.count(), 1))
    # A form with a higher document frequency stays below the threshold even if it occurs in every
    # text with the entity. Round up to keep forms that lie exactly on the bound.
    frequency_bound = ceil(
        col("with_entity") * exp(information_content * (1 - policy.max_disclosure))
    )
    entities = _recurring_entities(mentions, policy)
    max_frequency = entities.agg(F.max(frequency_bound)).first()[0] or 0

    entity_texts = _semi_join_texts(texts, entities, policy)
    cooccurring_forms = entity_texts.select(
        "row", explode(_extract_forms("text", policy)).alias("form")
    )
    forms = _form_document_frequencies(texts, cooccurring_forms, policy).where(
        col("with_form") <= max_frequency
    )
    forms = materialize(forms, "forms")
    rare_forms = adaptive_lookup(
        cooccurring_forms, forms, "form", "row", "inner", policy.max_broadcast_rows
    )
    # Repartition by row and form to avoid skew from common entities or long texts.
    rare_forms = rare_forms.repartition(task_count(texts.sparkSession), "row", "form")
    pair_counts = (
        adaptive_lookup(
            rare_forms, entities, "row", "form", "inner", policy.max_broadcast_rows
        )
        .where(col("with_form") <= frequency_bound)
        .groupBy("entity", "form", "with_entity", "with_form")
        .agg(
            count("*").alias("together"), count_distinct("row.text_hash").alias("texts")
        )
        .where(col("texts") >= policy.min_texts)
    )
    pmi = log(col("together") / col("with_form")) + information_content
    disclosures = pair_counts.groupBy("form").agg(
        F.max(try_divide(pmi, information_content)).alias("disclosure")
    )
    return disclosures.where(col("disclosure") >= policy.max_disclosure)


def _find_term_spans(
    texts: DataFrame,
    mentions: DataFrame,
    revealing_terms: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Find the spans of revealing terms, computing offsets only for texts that contain one."""
    replacements = revealing_terms.select(
        _hash_form(col("term"), False).alias("form"), "replacement"
    )

    def join_replacements(rows: DataFrame, term: Column) -> DataFrame:
        hashed = rows.withColumn("form", _hash_form(term, False))
        return adaptive_lookup(
            hashed, replacements, "form", "row", "inner", policy.max_broadcast_rows
        )

    texts_in_scope = (
        texts if policy.everywhere else _semi_join_texts(texts, mentions, policy)
    )
    terms = texts_in_scope.select("row", explode(_extract_terms("text")).alias("term"))
    word_spans = _words_with_offsets(
        _semi_join_texts(texts, join_replacements(terms, col("term")), policy)
    )
    return join_replacements(word_spans, lower("value")).select(
        *_SPAN_COLUMNS, "replacement"
    )


def _words_with_offsets(texts: DataFrame) -> DataFrame:
    """Return every word with its offsets, derived from passage offsets to avoid shuffling words."""
    term_pattern = literal(_TERM)
    passages = _matches(texts, {"term": _PASSAGE}).withColumn(
        "marked",
        expr(f"regexp_replace(replace(value, '|', ' '), {term_pattern}, '$0|')"),
    )
    explode_words = (
        f"posexplode(regexp_extract_all(value, {term_pattern}, 0)) AS (number, value)"
    )
    # A delimiter follows every word, so the prefix up to a word's end includes `number` delimiters.
    prefix = "substring_index(marked, '|', number + 1)"
    with_end_offsets = passages.selectExpr(
        "row", "kind", "start", "first_byte", "marked", explode_words
    ).selectExpr(
        "row",
        "kind",
        "value",
        f"start + length({prefix}) - number AS end",
        f"first_byte + octet_length({prefix}) - number AS end_byte",
    )
    return _with_start_offsets(with_end_offsets)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in a text. Slices by byte, since slicing by code point requires a scan."""

    def rebuild_text(text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return text_bytes.substr(
                (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def render_segment(span: Column) -> Column:
            return concat(
                slice_text(span["covered"], span["first_byte"]), span["replacement"]
            )

        uncovered_spans = F.filter(
            spans, lambda span: span["end_byte"] > span["covered"]
        )
        suffix = slice_text(array_max(spans["end_byte"]), length(text_bytes))
        return concat(
            array_join(transform(uncovered_spans, render_segment), ""), suffix
        )

    # Bind the bytes to a lambda argument so that the text is cast once rather than per span.
    return transform(array(text.cast("binary")), rebuild_text)[0]
