"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010).

Each text is split into sentences, each sentence is normalised and mapped to the ids of known
licence sentences, and ordered rules are matched against the resulting id sequence. The whole scan
is a single projection in the JVM, without a shuffle.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from judgeworks.llm.licence_catalog import (
    CATEGORIES,
    COMMON_LICENCES,
    LicenceCatalog,
    LicenceRule,
)

UNKNOWN, NONE = "unknown", "none"

# Sentences end at a blank line or terminal punctuation, except the period in these abbreviations.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|ver|inc|ltd|co|corp|e\.g|i\.e)\.)\s|\n\s*\n"
_LICENSING_MENTION_PATTERN = r"\blicens(?:e[ds]?|ing)\b"


def scan_licences(
    documents: DataFrame, catalog: LicenceCatalog = COMMON_LICENCES
) -> DataFrame:
    """Detect the licences stated anywhere in each ``(doc_id, text)`` row. Returns:

    - ``sentence_ids``: the ids of known sentences, in text order. Other sentences are omitted, but
      an unrecognised sentence about licensing appears as ``unknown`` and interrupts a rule match;
    - ``licences``: the detected licences, sorted and deduplicated;
    - ``category``: the most restrictive category among them. If no licence is detected, it is
      ``unknown`` when there is an unrecognised licensing sentence and ``none`` otherwise.

    There is one output row per input row, even for null or duplicate ids. A null or empty text
    has no sentences.
    """
    return (
        documents.select("doc_id", _extract_sentence_ids(catalog).alias("sentence_ids"))
        .withColumn("found", _apply_rules(col("sentence_ids"), catalog))
        .select(
            "doc_id",
            array_sort(array_distinct("found.licence")).alias("licences"),
            _resolve_category(col("sentence_ids"), col("found")).alias("category"),
            "sentence_ids",
        )
    )


def filter_by_licence_category(
    documents: DataFrame,
    categories: Collection[str],
    catalog: LicenceCatalog = COMMON_LICENCES,
) -> DataFrame:
    """Keep rows whose ``scan_licences`` category is in ``categories``, preserving all columns."""
    valid_categories = (*CATEGORIES, UNKNOWN, NONE)
    if not set(categories) <= set(valid_categories):
        raise ValueError(f"Choose categories among {', '.join(valid_categories)}.")

    def has_allowed_category(sentence_ids: Column) -> Column:
        return _resolve_category(
            sentence_ids, _apply_rules(sentence_ids, catalog)
        ).isin(list(categories))

    # Bind the sentence ids to a lambda argument so they are evaluated once, not per reference.
    return documents.filter(
        exists(array(_extract_sentence_ids(catalog)), has_allowed_category)
    )


def _extract_sentence_ids(catalog: LicenceCatalog) -> Column:
    text = lower(coalesce("text", lit("")))
    sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(catalog.keywords),
    )
    normalised = transform(sentences, _normalise_sentence)
    return flatten(
        transform(normalised, lambda sentence: _match_sentence_ids(sentence, catalog))
    )


def _resolve_category(sentence_ids: Column, matched_rules: Column) -> Column:
    strictest_category = get(
        lit(list(CATEGORIES)), array_max(matched_rules["strictness"])
    )
    fallback_category = when(array_contains(sentence_ids, UNKNOWN), UNKNOWN).otherwise(
        NONE
    )
    return coalesce(strictest_category, fallback_category)


def _normalise_sentence(sentence: Column) -> Column:
    """Collapse punctuation, comment markers and line breaks to single spaces and unify spelling."""
    cleaned = regexp_replace(sentence, r"[^\p{L}\p{N}©]+", " ")
    return replace(cleaned, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column, catalog: LicenceCatalog) -> Column:
    """Return the ids matched in a sentence, in order. One sentence can list several clauses."""
    matches = [
        when(
            sentence.rlike(pattern),
            struct(
                regexp_instr(sentence, lit(pattern)).alias("at"),
                lit(sentence_id).alias("id"),
            ),
        )
        for sentence_id, pattern in catalog.sentences.items()
    ]
    matched_ids = sort_array(array_compact(array(*matches)))["id"]
    fallback_ids = array_compact(
        array(when(sentence.rlike(_LICENSING_MENTION_PATTERN), UNKNOWN))
    )
    # Bind the array to a lambda argument so it is evaluated once, although it is referenced twice.
    wrapped_ids = transform(
        array(matched_ids), lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids)
    )
    return wrapped_ids[0]


def _apply_rules(sentence_ids: Column, catalog: LicenceCatalog) -> Column:
    """Return the matching rules. Each match consumes its sentences before the next rule runs."""
    rules = array(
        *(
            struct(
                lit(rule.licence).alias("licence"),
                lit(CATEGORIES.index(rule.category)).alias("strictness"),
                lit(_build_rule_pattern(rule)).alias("pattern"),
            )
            for rule in catalog.rules
        )
    )
    empty_rules = F.slice(rules, 1, 0)

    def build_state(remaining: Column, matched_rules: Column) -> Column:
        return struct(remaining.alias("left"), matched_rules.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc["left"], rule["pattern"], lit("<>"))
        updated_acc = build_state(remaining, array_append(acc["found"], rule))
        return when(rlike(acc["left"], rule["pattern"]), updated_acc).otherwise(acc)

    id_sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    matched_rules = aggregate(rules, build_state(id_sequence, empty_rules), apply_rule)[
        "found"
    ]
    return when(size(sentence_ids) > 0, matched_rules).otherwise(empty_rules)


def _build_rule_pattern(rule: LicenceRule) -> str:
    return "".join(
        f"(?:<{re.escape(sentence_id.removesuffix('?'))}>)"
        + "?" * sentence_id.endswith("?")
        for sentence_id in rule.sentences.split()
    )
