"""Detect benchmark contamination in training documents using the phrase index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from tickerloom.llm.expressions import bind_once, map_sliding_windows
from tickerloom.llm.joins import (
    ROW_KEY,
    broadcast_if_small,
    join_null_safe,
    join_skewed,
    select_keyed_rows,
    select_keyed_texts,
)
from tickerloom.llm.phrase_index import (
    build_index,
    document_lengths,
    find_phrases,
    extract_terms,
)
from tickerloom.storage.scratch import keeping_result_only, create_scratch_dir, stage


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least `min_hit_percent` of its words.

    An n-gram is `window_words` consecutive words of an item, or the whole item if it is shorter.
    A match may contain up to `slop` inserted words.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    slop: int = 0


@keeping_result_only
def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index: DataFrame | None = None,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Measure each document's overlap with `benchmark`, which has `item_id` and `text` columns.

    Returns one row per input row with `doc_id`, `text_hash`, `n_words`, `n_hit` (words covered by
    any n-gram match), `spans` (those matches), `item_ids` (sorted as strings) and `contaminated`.
    Pass an existing `index` of the documents to reuse it, along with its `dictionary` if it has
    one. Otherwise a temporary index is built.

    Texts are never truncated. Null or empty texts have no words and are not contaminated. Rows with
    a null or duplicate `doc_id` are each evaluated on their own text. Items without words match
    nothing, duplicate items count once, and items with a null id match but are omitted from
    `item_ids`. Other columns are ignored. An empty benchmark flags no documents.
    """
    if index is None:
        index = build_index(
            documents, create_scratch_dir(documents.sparkSession, "phrase-index")
        )
    phrases = stage(
        _build_benchmark_ngrams(benchmark, rule.window_words), "benchmark-windows"
    )
    matches = stage(
        find_phrases(index, phrases, rule.slop, dictionary), "benchmark-matches"
    )
    spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    doc_spans = matches.groupBy(*ROW_KEY).agg(spans)
    doc_stats = select_keyed_texts(documents).select(*ROW_KEY)
    for stats_df in (
        document_lengths(index),
        doc_spans,
        _get_matched_items(matches, phrases),
    ):
        doc_stats = join_null_safe(doc_stats, stats_df, ROW_KEY, "left")
    n_hit, n_words = col("n_hit"), col("n_words")
    return doc_stats.select(
        *ROW_KEY,
        coalesce("n_words", lit(0)).alias("n_words"),
        coalesce(_count_covered_words(col("spans")), lit(0))
        .cast("long")
        .alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * n_words)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by `measure_contamination`, preserving all input columns."""
    contaminated = measure_contamination(documents, benchmark, rule).filter(
        "contaminated"
    )
    contaminated = broadcast_if_small(contaminated.select(*ROW_KEY))
    return join_null_safe(
        select_keyed_rows(documents), contaminated, ROW_KEY, "left_anti"
    ).select("row.*")


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram with its `phrase_id`, `terms` and source item ids (`owners`)."""

    def extract_ngrams(terms: Column) -> Column:
        ngrams = map_sliding_windows(terms, ngram_size, lambda window: window)
        return when(size(terms).between(1, ngram_size), array(terms)).otherwise(ngrams)

    ngram = explode(
        bind_once(extract_terms(col("text").cast("string")), extract_ngrams)
    )
    return (
        benchmark.select(col("item_id").cast("string"), ngram.alias("terms"))
        .groupBy("terms")
        .agg(sort_array(collect_set("item_id")).alias("owners"))
        .withColumn("owners_key", unhex(sha2(to_json("owners"), 256)))
        .withColumn("phrase_id", monotonically_increasing_id())
    )


def _get_matched_items(matches: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the benchmark `item_ids` for each document with a match.

    A prompt shared by a whole benchmark yields many n-grams with the same long list of item ids.
    Matches therefore carry only a hash of the list, and each distinct list is joined once per document.
    """
    phrase_keys = phrases.select("phrase_id", "owners_key")
    keyed_matches = join_skewed(
        matches, phrase_keys, ["phrase_id"], [*ROW_KEY, "start"]
    )
    item_lists = stage(
        phrases.select("owners_key", "owners").distinct(), "window-owners"
    )
    doc_keys = keyed_matches.select(*ROW_KEY, "owners_key").distinct()
    doc_items = join_skewed(
        doc_keys, item_lists, ["owners_key"], ROW_KEY, size("owners") + 1
    )
    item_ids = sort_array(array_distinct(flatten(collect_list("owners"))))
    return doc_items.groupBy(*ROW_KEY).agg(item_ids.alias("item_ids"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        word_count = acc.words + end - greatest(acc.end, span.start)
        return struct(word_count.alias("words"), end.alias("end"))

    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate(spans, initial, merge_span).words
