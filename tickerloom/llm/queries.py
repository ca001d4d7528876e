"""Queries that run each corpus operator on a data directory and summarize its output."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
)

from tickerloom.llm.decontamination import measure_contamination
from tickerloom.llm.filter_audit import audit_filters
from tickerloom.llm.jaccard_join import JaccardSettings, similar_groups
from tickerloom.llm.language_id import (
    LanguageModel,
    identify_languages,
    read_pieces,
    train_language_model,
    calibrate_limits,
)
from tickerloom.llm.line_dedup import deduplicate_lines
from tickerloom.llm.packing import pack_documents, unpack_sequences
from tickerloom.llm.quality import BASE_THRESHOLDS, apply_quality_rules
from tickerloom.llm.simhash import near_duplicate_groups
from tickerloom.llm.site_templates import extract_main_text
from tickerloom.llm.token_files import read_token_files, write_token_files
from tickerloom.llm.tokenizer import vocabulary_path
from tickerloom.llm.toxicity import score_toxicity, train_toxicity_model
from tickerloom.llm.whitening import fit_whitening, identity_error, whiten
from tickerloom.storage.scratch import create_scratch_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_TOKENIZER = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
JACCARD_SETTINGS = JaccardSettings(shingle_words=4, percent=85)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL used to validate the named query on a small sample."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sequences = pack_documents(documents, vocabulary_path(PACKING_TOKENIZER))
    return unpack_sequences(sequences).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and hash the matched item IDs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return measure_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, filter decision and failed rules."""
    base_rules = lit([rule.name for rule in BASE_THRESHOLDS])
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent lines dropped from each document and hash the remaining text."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_lines").cast("long"),
        size("dropped").cast("long").alias("n_dropped"),
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(documents, train_corpus_language_model(documents)).select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def train_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language ID model on the `lang` labels, holding out a third for evaluation."""
    pieces = read_pieces(vocabulary_path(LANGUAGE_TOKENIZER))
    return train_language_model(documents.filter(~_is_language_holdout()), pieces)


def train_corpus_language_filter(documents: DataFrame) -> LanguageModel:
    """Train a language ID model and calibrate unknown-language thresholds on the holdout set."""
    return calibrate_limits(
        train_corpus_language_model(documents), documents.filter(_is_language_holdout())
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site template."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    folder = folder or create_scratch_dir(spark, "tokens")
    write_token_files(documents, folder, vocabulary_path(TOKEN_FILE_TOKENIZER))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` quarter."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    return score_toxicity(documents, train_toxicity_model(documents, labels)).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("offending").cast("long").alias("n_offending"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum ID (Hamming distance <= 4)."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def similar_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and component's minimum ID (Jaccard >= 0.85)."""
    return similar_groups(
        read_corpus_table(spark, data_dir, "documents"), JACCARD_SETTINGS
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinates on the top eight principal components.

    `deviation` grows quadratically with the row count and is null if it overflows a long.
    `deviation_digits` always holds the full value as a string.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings)
    variance_ratios = lit((model.variances / model.trace).tolist()).cast(
        "array<double>"
    )
    coordinates = whiten(embeddings, model).select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.centre.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        variance_ratios[col("place")].alias("explained"),
        lit(identity_error(embeddings, model)).alias("identity_error"),
        col("deviation").cast("string").alias("deviation_digits"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source at each step of all 120 permutations of the five filters."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return audit_filters(documents, read_corpus_table(spark, data_dir, "labels"))


def _is_language_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
