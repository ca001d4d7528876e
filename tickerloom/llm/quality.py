"""Text quality rules, defined as thresholds and compiled into a single Spark projection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.expressions import bind_once, map_sliding_windows


class Threshold(NamedTuple):
    """A quality rule that bounds the metric `count`, or the ratio `count / per` if `per` is set.

    The bounds are inclusive and compared exactly. A ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=20),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Threshold("symbols", "n_symbols", per="n_words", at_most=0.1),
    Threshold("shouting", "n_upper_words", per="n_words", at_most=0.3),
    Threshold("no_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.3),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Threshold("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et il la le les par pas pour que qui sur un une",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
}

_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_UPPER_WORD = r"[A-Z]{2}\S*"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_REPEAT_WINDOW = 8


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Return `doc_id`, text metrics, `failed_rules` and a `kept` flag for each input row.

    Words are split on ASCII whitespace, and blank lines are not counted. All metrics are zero for
    null or empty text, and long texts are never truncated. Rows are evaluated independently, so
    null ids and duplicate rows pass through. Other columns are ignored, and empty input produces
    no rows. `stop_words` overrides the built-in lists and must be lowercase.
    """
    report = quality_report(col("text").cast("string"), thresholds, stop_words)
    return documents.select("doc_id", report.alias("report")).select(
        "doc_id", "report.*"
    )


def quality_report(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] | None = None,
) -> Column:
    """Build the report struct for `apply_quality_rules`, tokenizing the text once for all rules."""
    if stop_words is None:
        stop_words = " ".join(STOP_WORDS.values()).split()
    stop_words = sorted(set(stop_words))
    text = coalesce(text, lit(""))
    text_parts = struct(
        text.alias("text"),
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    metric_names = list(_text_counts(text_parts, stop_words))
    unknown = {name for rule in thresholds for name in (rule.count, rule.per)} - {
        *metric_names,
        None,
    }
    if unknown:
        raise ValueError(f"unknown counts {sorted(unknown)}; there are {metric_names}")

    def compute_metrics(parts: Column) -> Column:
        metrics = _text_counts(parts, stop_words)
        return struct(
            *(metrics[name].cast("long").alias(name) for name in metric_names)
        )

    def evaluate_rules(metrics: Column) -> Column:
        violations = (
            when(_violates_rule(rule, metrics), rule.name) for rule in thresholds
        )
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return struct(
            *(metrics[name].alias(name) for name in metric_names),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return bind_once(bind_once(text_parts, compute_metrics), evaluate_rules)


def _text_counts(parts: Column, stop_words: list[str]) -> dict[str, Column]:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    max_stop_word_bytes = max((len(word.encode()) for word in stop_words), default=0)

    def is_stop_word(word: Column) -> Column:
        return (octet_length(word) <= max_stop_word_bytes) & lower(word).isin(
            stop_words
        )

    def ends_with_ellipsis(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_stop_words": size(F.filter(words, is_stop_word)),
        "n_upper_words": regexp_count(text, lit(_UPPER_WORD)),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET_LINE))),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length `_REPEAT_WINDOW`.

    The exact sort-and-compare step only runs for texts in which two n-grams share a hash.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous, following = (
                get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == previous) | (entry["window"] == following)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW))

        return aggregate(
            transform(starts, non_overlapping_length), lit(0), lambda acc, x: acc + x
        )

    ngram_hashes = map_sliding_windows(words, _REPEAT_WINDOW, xxhash64)
    all_distinct = bind_once(
        ngram_hashes, lambda hashes: size(array_distinct(hashes)) == size(hashes)
    )
    indexed_ngrams = transform(
        map_sliding_windows(words, _REPEAT_WINDOW, lambda ngram: concat_ws(" ", ngram)),
        lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
    )
    exact_count = bind_once(
        bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
        count_covered_words,
    )
    return when(all_distinct, 0).otherwise(exact_count)


def _violates_rule(rule: Threshold, metrics: Column) -> Column:
    def excess_over(bound: float) -> Column:
        ratio = Fraction(bound).limit_denominator()
        divisor = metrics[rule.per] if rule.per else lit(1)
        return metrics[rule.count] * ratio.denominator - divisor * ratio.numerator

    below_min = lit(False) if rule.at_least is None else excess_over(rule.at_least) < 0
    above_max = lit(False) if rule.at_most is None else excess_over(rule.at_most) > 0
    return below_min | above_max
