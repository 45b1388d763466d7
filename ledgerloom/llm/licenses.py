"""Recognizing licences from their sentences, with built-in expressions only and without a shuffle.

A text is split into sentences, and each is normalized and mapped to the identifiers of the known licence sentences
in it. The resulting sequence is then read from left to right, and at each place the first rule of ``license_rules``
that matches takes its sentences. So the three clauses of one BSD licence are not also reported as the two of another,
and "All rights reserved" stands for a proprietary text only where no grant follows it.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import VALID_TEXT, wrap_documents
from ledgerloom.llm.license_rules import (
    LICENSE_NAME_PREFIX,
    CATEGORIES,
    GENERIC_PATTERNS,
    GRANT_WORDING,
    LEGAL_TERMS,
    LICENSE_NAME_PATTERNS,
    OTHER_TEXT,
    PLUS_AFTER_VERSION,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
)

# Sentences end at punctuation before white space, except after a common abbreviation, and at a line without words.
_SENTENCE_END = (
    r"[.!?](?<!\b(?:v|ver|inc|ltd|co|corp)\.)[\"')]*\s|\n[^\p{L}\p{N}\n]*+\n"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, the sorted ``licenses`` that it grants, the most restrictive of them as ``license`` with its
    ``category``, the ``sentence_ids`` of its legal sentences in order, how many are ``n_unknown``, and the ``document``.

    Texts of any length are scanned whole. A null or empty one, like any without a licence, has empty lists and a null
    ``license`` and ``category``. Of two equally restrictive licences, the one that sorts first is named. Repeated rows
    and null ids are scanned like any other, other columns are only handed back whatever their names, and an empty
    table gives no rows.
    """
    rules = [(rule.license, rule.sequence) for rule in RULES]
    restrictions = {rule.license: CATEGORIES.index(rule.category) for rule in RULES}
    restriction = F.map_from_arrays(
        F.lit(list(restrictions)), F.lit(list(restrictions.values()))
    )

    sentences = F.split("text", _SENTENCE_END)
    worded = F.filter(
        F.transform(sentences, _normalize_sentence),
        lambda sentence: sentence.rlike(r"\p{L}{2}"),
    )
    matches = F.regexp_extract_all(
        F.array_join("sequence", " "),
        F.lit(rf"(?<!\S){_any_of(pattern for _, pattern in rules)}(?!\S)"),
        0,
    )
    licenses = F.transform(matches, lambda match: _first_matching_label(match, rules))
    strictest = F.array_min(
        F.transform(
            "licenses",
            lambda name: F.struct(restriction[name].alias("rank"), name.alias("name")),
        )
    )
    return (
        wrap_documents(docs)
        .withColumn(
            "text",
            F.regexp_replace(
                F.lower(F.expr(VALID_TEXT)), PLUS_AFTER_VERSION, " or later"
            ),
        )
        .withColumn(
            "sequence",
            F.coalesce(F.flatten(F.transform(worded, _match_sentence_ids)), F.array()),
        )
        .withColumn("licenses", F.sort_array(F.array_distinct(licenses)))
        .withColumn("strictest", strictest)
        .select(
            "doc_id",
            "licenses",
            F.col("strictest.name").alias("license"),
            F.get(F.lit(list(CATEGORIES)), "strictest.rank").alias("category"),
            F.array_remove("sequence", OTHER_TEXT).alias("sentence_ids"),
            F.size(
                F.filter("sequence", lambda identifier: identifier == UNKNOWN)
            ).alias("n_unknown"),
            "document",
        )
    )


def _contains_any(text: Column, terms: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(term) for term in terms))


def _any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


def _first_matching_label(
    value: Column, labelled_patterns: Iterable[tuple[str, str]]
) -> Column:
    """The label of the first pattern that matches all of ``value``."""
    return F.coalesce(
        *(
            F.when(value.rlike(f"^(?:{pattern})$"), label)
            for label, pattern in labelled_patterns
        )
    )


def _normalize_sentence(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """The known sentences within one, in order. There can be several, as titles and list items lack a full stop."""
    known = rf"\b(?:{_any_of(SENTENCE_PATTERNS.values())}|{LICENSE_NAME_PREFIX}{_any_of(LICENSE_NAME_PATTERNS.values())})\b"
    labelled = [
        *SENTENCE_PATTERNS.items(),
        *((label, f".*\\b{name}") for label, name in LICENSE_NAME_PATTERNS.items()),
    ]
    matches = F.regexp_extract_all(sentence, F.lit(known), 0)
    is_legal = _contains_any(sentence, LEGAL_TERMS)
    is_everyday = F.forall(
        matches, lambda match: match.rlike(f"^{_any_of(GENERIC_PATTERNS)}$")
    )
    is_known = sentence.rlike(known) & (
        is_legal | ~is_everyday | sentence.rlike(GRANT_WORDING)
    )
    return (
        F.when(
            is_known,
            F.transform(matches, lambda match: _first_matching_label(match, labelled)),
        )
        .when(is_legal, F.lit([UNKNOWN]))
        .otherwise(F.lit([OTHER_TEXT]))
    )
