"""Recognising licences by their sentences, with built-in functions only and without a shuffle.

A text is cut into sentences. Each is normalised and mapped to the identifiers of the known licence
sentences that it holds. The resulting sequence is matched against the catalog's rules in order, and
each rule uses up the sentences that it matches, so a long licence is not also taken for a shorter
one.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.functions.evaluation import evaluate_once
from veragauge.llm.license_catalog import DEFAULT_CATALOG, LicenseCatalog, LicenseRule

_UNKNOWN = "-"
# A single line break ends no sentence, as licence texts are wrapped. Nor does the stop in "v. 2".
_SENTENCE_END = r"(?<!\bv)[.!?]\s|\n[ \t\r]*\n"


def scan_licenses(
    documents: DataFrame, catalog: LicenseCatalog = DEFAULT_CATALOG, most_gap: int = 3
) -> DataFrame:
    """One row per input row: ``doc_id, license, category, licenses, sentence_ids``.

    ``licenses`` lists all that apply in the order of the rules; ``license`` and ``category`` are
    those of the first. ``sentence_ids`` are the known sentences in text order. Without a match, as
    for a null or empty text, ``license`` is null and ``category`` is ``unknown``. Whole texts are
    scanned, and null ids and repeated rows are handed on.

    Args:
        most_gap: How many unknown sentences may lie between two sentences of a rule.
    """
    lowered = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    texts = documents.select("doc_id", evaluate_once(lowered).alias("text"))
    sequence = F.when(
        _contains_keyword(F.col("text"), catalog),
        _extract_sentence_ids(F.col("text"), catalog),
    )
    sequences = texts.select("doc_id", evaluate_once(sequence).alias("sequence"))
    known = F.array_remove(F.coalesce("sequence", F.array()), _UNKNOWN)
    found = F.when(
        F.size(known) > 0, _match_rules(F.col("sequence"), catalog, most_gap)
    )
    matched = sequences.select(
        "doc_id", known.alias("known"), evaluate_once(found).alias("rules")
    )
    first = F.get("rules", 0)
    return matched.select(
        "doc_id",
        first["license"].alias("license"),
        F.coalesce(first["category"], F.lit("unknown")).alias("category"),
        F.array_distinct(F.coalesce("rules.license", F.array())).alias("licenses"),
        F.col("known").alias("sentence_ids"),
    )


def _contains_keyword(text: Column, catalog: LicenseCatalog) -> Column:
    return reduce(or_, (text.contains(cue) for cue in catalog.cues))


def _extract_sentence_ids(text: Column, catalog: LicenseCatalog) -> Column:
    """The identifiers of each sentence in turn, or a dash for a sentence that has none."""

    def normalised(sentence: Column) -> Column:
        padded = F.concat(F.lit(" "), sentence, F.lit(" "))
        spaced = F.regexp_replace(padded, r"[^\p{L}\p{N}]+", " ")
        respelled = F.replace(spaced, F.lit("licenc"), F.lit("licens"))
        return F.when(_contains_keyword(sentence, catalog), respelled)

    def identified(sentence: Column) -> Column:
        known = catalog.sentences.items()
        tests = (F.when(sentence.rlike(f" {pattern} "), key) for key, pattern in known)
        keys = F.when(sentence.isNotNull(), F.concat_ws(" ", *tests)).otherwise("")
        return F.split(F.regexp_replace(keys, "^$", _UNKNOWN), " ")

    sentences = F.transform(F.split(text, _SENTENCE_END), normalised)
    return F.flatten(F.transform(sentences, identified))


def _match_rules(sequence: Column, catalog: LicenseCatalog, most_gap: int) -> Column:
    """The rules that match a sequence of identifiers, in the catalog's order."""
    rules = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(rule.category).alias("category"),
                F.lit(_build_rule_regex(rule, most_gap)).alias("pattern"),
            )
            for rule in catalog.rules
        )
    )

    def state(unused: Column, found: Column) -> Column:
        return F.struct(unused.alias("unused"), found.alias("found"))

    def try_rule(before: Column, rule: Column) -> Column:
        unused = F.regexp_replace(
            before["unused"], rule["pattern"], F.lit(f" {_UNKNOWN}")
        )
        after = state(unused, F.array_append(before["found"], rule))
        return F.when(
            F.regexp_like(before["unused"], rule["pattern"]), after
        ).otherwise(before)

    spelled = F.concat(F.lit(" "), F.array_join(sequence, " "), F.lit(" "))
    return F.aggregate(rules, state(spelled, F.slice(rules, 1, 0)), try_rule)["found"]


def _build_rule_regex(rule: LicenseRule, most_gap: int) -> str:
    """A regular expression for a rule, over identifiers that each follow a space."""
    first, *others = rule.sentences.split()
    gap = f"(?: {_UNKNOWN}){{0,{most_gap}}}"
    steps = (f"(?:{gap} {key.rstrip('?')}){'?' * key.endswith('?')}" for key in others)
    return f" {first}{''.join(steps)}(?= )"
