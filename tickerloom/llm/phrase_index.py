"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a Parquet table of postings (`term`, `doc_id`, `text_hash`, `position`). It is
partitioned by document: texts are distributed across small segments, and one task inverts each
segment so that a term's postings are contiguous. Building the index never shuffles postings, and
the posting list of a frequent term is spread across all segments. Each segment is sorted by
`shelf`, the term's hash bucket, so a query with few terms reads only their Parquet pages. Each text
belongs to a single `segment`, so a candidate is verified against that segment only. All processing
uses native Spark expressions.
"""

from __future__ import annotations

from secrets import randbits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tickerloom.llm.expressions import ascii_lower
from tickerloom.llm.joins import (
    ROW_KEY,
    broadcast_if_small,
    join_null_safe,
    join_skewed,
    select_keyed_texts,
    prefilter_by_bitmap,
)
from tickerloom.llm.shelves import build_bucket_filter, bucketed_writer
from tickerloom.storage.scratch import scratch_scope, stage

# Runs of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"
_POSTINGS_SCHEMA = (
    "term string, doc_id long, text_hash long, position int, shelf int, segment long"
)
_DICTIONARY_SCHEMA = "term string, count long, shelf int"
# Sentinel term appended to every text, so its position equals the text's word count.
_END_OF_TEXT = ""
_POSITION_KEY = [*ROW_KEY, "position"]
_MATCH_KEY = ["phrase_id", *ROW_KEY, "start"]
_LEADING_TERMS = 2
# Sorting postings takes about fifteen times the memory of their text, so segments are kept small.
_SEGMENT_BYTES = 4 << 20
_BUCKET_BITS = 12
_PAGE_ROWS = 4000
# A segment has about 150 pages, so filtering on more buckets than this would skip few of them.
_MAX_PUSHDOWN_BUCKETS = 128
# Fall back to scanning all segments when candidates span more than this many.
_MAX_PUSHDOWN_SEGMENTS = 10_000


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing ASCII letters only."""
    return transform(_words(text), lambda word: ascii_lower(word))


def build_index(documents: DataFrame, folder: str) -> DataFrame:
    """Append the postings of `documents` to the index in `folder` and return the full index.

    A null or empty text has no words. Indexing a row twice does not affect search results.
    """
    words = concat(_words(col("text")), lit([_END_OF_TEXT]))
    texts = select_keyed_texts(documents)
    num_segments = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _SEGMENT_BYTES + 1
    (
        texts.repartition(num_segments)
        .select(*ROW_KEY, posexplode(words).alias("position", "word"))
        .select(ascii_lower(col("word")).alias("term"), *ROW_KEY, "position")
        # A single integer sort key lets Spark use radix sort.
        .sortWithinPartitions(F.hash("term"))
        .withColumn("shelf", _term_bucket(col("term")))
        .withColumn("segment", lit(randbits(62)).cast("long") + spark_partition_id())
        .write.option("parquet.dictionary.page.size", 16 << 20)
        .option("parquet.page.row.count.limit", _PAGE_ROWS)
        .parquet(folder, mode="append")
    )
    return read_index(documents.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_POSTINGS_SCHEMA).parquet(folder)


@scratch_scope()
def build_dictionary(index: DataFrame, folder: str) -> DataFrame:
    """Write the `count` of every indexed `term` to a new `folder` and return that table.

    The dictionary saves a term-counting pass per query, so it is worth building for a long-lived
    index. It only determines term evaluation order, so a stale dictionary does not affect results.
    """
    counts = stage(index.groupBy("term").count(), "all-term-counts")
    bucketed_writer(counts, "term", counts.count()).parquet(folder)
    return read_dictionary(index.sparkSession, folder)


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DICTIONARY_SCHEMA).parquet(folder)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the word count (`n_words`) of every indexed text."""
    sentinel = lit(_END_OF_TEXT)
    end_postings = index.filter(
        (col("shelf") == _term_bucket(sentinel)) & (col("term") == sentinel)
    )
    return end_postings.groupBy(*ROW_KEY).agg(
        F.max("position").cast("long").alias("n_words")
    )


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Find all matches of `phrases`, each with a unique `phrase_id` and an array of `terms`.

    A match contains the terms in order with at most `slop` intervening words in total, so 0
    requires an exact match. Returns `phrase_id`, `doc_id`, `text_hash` and the word positions
    `start` and `end` (exclusive), with the nearest end for each start. Empty phrases never match.

    A posting at position p for a phrase's i-th term implies a candidate start at p - i. The posting
    lists of each phrase's rarest terms are intersected on that start first. The longer lists of its
    other terms are then read only from segments that contain candidates. Term frequencies come from
    `dictionary` if provided, and are otherwise computed from the index. If there are too many
    phrases to broadcast, skewed join keys (frequent terms or phrases) are spread across tasks.
    """
    slots = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    pruned_index = _prune_pages(slots, index)
    slots = stage(
        _rank_terms_by_rarity(slots, pruned_index, dictionary), "phrase-terms"
    )
    drift = explode(sequence(lit(0), lit(slop)))
    slots = (
        slots.withColumn("drift", drift) if slop else slots.withColumn("drift", lit(0))
    )
    relative_position = col("offset") + col("drift")

    rare_terms = slots.filter(col("rarity") <= _LEADING_TERMS)
    has_all_rare_terms = bit_count("voters") == least("length", lit(_LEADING_TERMS))
    rare_postings = prefilter_by_bitmap(
        _prune_pages(rare_terms, index), rare_terms, "term"
    )
    candidates = stage(
        join_skewed(
            rare_postings, rare_terms, ["term"], _POSITION_KEY, _term_broadcast_weight()
        )
        .withColumn("start", col("position") - relative_position)
        .groupBy(*_MATCH_KEY, "length")
        .agg(
            expr("bit_or(shiftleft(1, rarity)) AS voters"),
            F.min("segment").alias("segment"),
        )
        .filter(has_all_rare_terms & (col("start") >= 0))
        .select(*_MATCH_KEY, "segment"),
        "phrase-candidates",
    )

    expected_postings = join_skewed(
        candidates.drop("segment"),
        slots,
        ["phrase_id"],
        _MATCH_KEY,
        _term_broadcast_weight(),
    )
    expected_postings = expected_postings.withColumn(
        "position", col("start") + relative_position
    )
    postings = _prune_segments(candidates, pruned_index)
    postings = prefilter_by_bitmap(
        prefilter_by_bitmap(postings, candidates, "text_hash"), slots, "term"
    )
    return (
        join_null_safe(
            expected_postings, postings, [*_POSITION_KEY, "term"], "left_semi"
        )
        .groupBy(*_MATCH_KEY, "length")
        .agg(sort_array(collect_list(struct("offset", "drift"))).alias("found"))
        .select(
            *_MATCH_KEY,
            (col("start") + _min_ordered_span("found", "length")).alias("end"),
        )
        .filter(col("end").isNotNull())
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _term_bucket(term: Column) -> Column:
    return shiftright(F.hash(term), 32 - _BUCKET_BITS)


def _prune_pages(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Filter the index to the terms' buckets when that is selective enough to skip pages.

    Parquet skips pages using each OR-ed equality predicate, but only the min and max of an IN list.
    """
    buckets = (
        terms.select(_term_bucket(col("term")))
        .distinct()
        .take(_MAX_PUSHDOWN_BUCKETS + 1)
    )
    if 0 < len(buckets) <= _MAX_PUSHDOWN_BUCKETS:
        index = index.filter(" OR ".join(f"shelf = {bucket}" for (bucket,) in buckets))
    return index.drop("shelf")


def _prune_segments(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Filter the index to segments that contain candidates, so Parquet can skip the other files."""
    segment_ids = [
        row.segment
        for row in candidates.select("segment")
        .distinct()
        .take(_MAX_PUSHDOWN_SEGMENTS + 1)
    ]
    if len(segment_ids) <= _MAX_PUSHDOWN_SEGMENTS and None not in segment_ids:
        index = index.filter(
            f"segment IN ({', '.join(map(str, segment_ids)) or 'NULL'})"
        )
    return index.drop("segment")


def _term_broadcast_weight() -> Column:
    """Return the row weight for broadcast size estimates. A long `term` counts as several rows."""
    return octet_length("term") / 32 + 1


def _rank_terms_by_rarity(
    slots: DataFrame, index: DataFrame, dictionary: DataFrame | None
) -> DataFrame:
    """Rank each phrase's terms by ascending frequency, with `rarity` 1 for the rarest.

    Without a dictionary, phrases with a term missing from the index are dropped, as they cannot
    match. A term missing from the dictionary may have been indexed later, so it is treated as rare.
    """
    if dictionary is None:
        counts = prefilter_by_bitmap(index, slots, "term").groupBy("term").count()
    else:
        counts = prefilter_by_bitmap(
            dictionary.filter(build_bucket_filter(slots, "term")), slots, "term"
        ).drop("shelf")
    frequencies = stage(counts, "term-counts")
    phrase_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        slots.join(
            broadcast_if_small(frequencies, _term_broadcast_weight()), "term", "left"
        )
        .withColumn("rarity", row_number().over(phrase_window))
        .withColumn("least_count", first("count").over(phrase_window))
        .filter(col("least_count").isNotNull() | lit(dictionary is not None))
        .select("phrase_id", "length", "offset", "term", "rarity")
    )


def _min_ordered_span(matches_col: str, length_col: str) -> Column:
    """Return the length in words of the shortest span with all terms in order, or null if none.

    `matches_col` holds sorted (offset, drift) pairs, where drift is the slop used up to that term.
    The first term must be at the start position, and drift must be non-decreasing across terms.
    """

    def extend_match(acc: Column, posting: Column) -> Column:
        is_valid_drift = when(posting.offset == 0, posting.drift == 0).otherwise(
            posting.drift >= acc.drift
        )
        next_acc = struct(
            (posting.offset + 1).alias("terms"), posting.drift.alias("drift")
        )
        return when((posting.offset == acc.terms) & is_valid_drift, next_acc).otherwise(
            acc
        )

    return aggregate(
        matches_col,
        struct(lit(0).alias("terms"), lit(0).alias("drift")),
        extend_match,
        lambda acc: when(acc.terms == col(length_col), acc.terms + acc.drift),
    )
