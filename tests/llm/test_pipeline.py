"""Tests for the corpus pipeline stages and for behavior shared by several queries."""

from __future__ import annotations

from collections import Counter
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import needs_vocabularies, read_rows, collect_row_counts
from tests.support.compare import assert_same_rows
from tickerloom.errors import JobError
from tickerloom.frames import create_small_df
from tickerloom.llm import queries
from tickerloom.llm.joins import salt_join_sides, join_skewed
from tickerloom.llm.model_files import save_language_model


@pytest.fixture(scope="module")
def empty_dir(corpus_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty corpus")
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@needs_vocabularies
def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, corpus, tmp_path
):
    # Use a model without thresholds so that the edge-case texts reach the downstream stages.
    model = queries.train_corpus_language_model(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    )
    save_language_model(spark, model, str(tmp_path / "lenient.json"))
    chunks_df = corpus_pipeline.run(
        spark, corpus_dir, str(tmp_path), str(tmp_path / "lenient.json")
    )
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    schema = pq.read_schema(f"{corpus_dir}/documents.parquet")
    assert all(
        (t.schema.names, t.schema.types) == (schema.names, schema.types) for t in tables
    )
    lang_filtered, line_deduped, near_deduped, decontaminated = (
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        for table in tables
    )

    rejected = Counter(corpus) - Counter(lang_filtered)
    assert {(9001, None), (9002, ""), (None, None)} <= set(
        rejected
    ) and rejected.total() < 10

    expected_lines = brute_force.kept_lines(lang_filtered, lang_filtered)
    assert Counter(line_deduped) == Counter(
        (doc_id, "\n".join(lines))
        for (doc_id, _), lines in zip(lang_filtered, expected_lines)
    )
    assert all(
        row["n_chars"] in (None, len(row["text"])) for row in tables[1].to_pylist()
    )

    groups = zip(line_deduped, brute_force.near_duplicates(line_deduped))
    assert Counter(near_deduped) == Counter(
        {row for row, (doc_id, _, min_id) in groups if doc_id == min_id}
    )

    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    contamination = zip(near_deduped, brute_force.contamination(near_deduped, items))
    assert Counter(decontaminated) == Counter(
        row for row, result in contamination if not result[-1]
    )
    assert Counter(lang_filtered) != Counter(line_deduped) and len(line_deduped) > len(
        near_deduped
    ) > len(decontaminated)

    token_counts = Counter()
    for doc_id, text in decontaminated:
        token_counts[doc_id] += len(
            brute_force.token_ids(queries.PACKING_TOKENIZER, text, 1)
        )
    assert collect_row_counts(chunks_df.groupBy("doc_id").sum("length")) == Counter(
        token_counts.items()
    )


@needs_vocabularies
def test_drops_unknown_languages_and_reuses_saved_model_on_unlabeled_corpus(
    spark, corpus_dir, sample_dir, tmp_path, monkeypatch
):
    def run_first_stage(data_dir, output_name, **options):
        return corpus_pipeline.run(
            spark, str(data_dir), str(tmp_path / output_name), **options
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    expected = Counter(read_rows(sample_dir, "documents", "doc_id", "lang"))
    # The single short word is the only edge-case document that could match a known language.
    result = run_first_stage(corpus_dir, "labelled").filter("text != 'one'")
    assert collect_row_counts(result, "doc_id", "lang") == expected

    docs_df = queries.read_corpus_table(spark, corpus_dir, "documents")
    unlabeled_df = docs_df.withColumn("lang", lit(None).cast("string"))
    unlabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(JobError, match="name a saved language model"):
        run_first_stage(tmp_path, "refused")
    assert (
        corpus_pipeline.identify_language(spark, unlabeled_df, "").count()
        == docs_df.count()
    )

    model_path = str(tmp_path / "labelled" / corpus_pipeline.LANGUAGE_MODEL_FILE)
    result = collect_row_counts(
        run_first_stage(tmp_path, "de", model_path=model_path, languages=["de"]),
        "doc_id",
        "lang",
    )
    german_rows = {row for row in expected if row[1] == "de"}
    assert {lang for _, lang in result} == {"de"} and len(
        german_rows ^ set(result)
    ) < 0.06 * len(german_rows)


def test_resumes_failed_run_and_rejects_changed_options(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def run_fake_stage(name, _spark, docs, _data_dir):
        calls.append(name)
        error_expr = "raise_error('stop made up for the test') IS NULL"
        return docs.filter(
            error_expr if len(calls) == 2 else f"doc_id % {2 * len(set(calls))} = 0"
        )

    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(run_fake_stage, name)) for name in ("a", "b")],
    )
    with pytest.raises(Exception, match="stop made up"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
        assert calls == ["a", "b", "b"] and {
            row.doc_id % 4 for row in result_df.collect()
        } == {0}
    with pytest.raises(JobError, match="other inputs or options"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path), languages=["en"])


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.deduplicated_lines,
        queries.filter_interactions,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
        )
    expected = connection.sql(queries.reference_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)


def test_salting_spreads_hot_key_across_salt_values(spark):
    skewed_df = spark.range(4000).select(
        "id", greatest(col("id") - 2999, lit(0)).alias("key")
    )
    lookup_df = create_small_df(
        spark, enumerate([3000] + [1] * 1000), "key long, load long"
    )
    skewed_df, lookup_df = salt_join_sides(skewed_df, lookup_df, ["key"], ["id"])
    salted_key_counts = collect_row_counts(
        skewed_df.join(lookup_df, ["key", "lane"]), "key", "lane"
    )
    assert salted_key_counts.total() == 4000 and max(salted_key_counts.values()) < 600


def test_skew_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, as_at_scale
):
    skewed_df = spark.range(4000).select(
        "id", greatest(col("id") - 2999, lit(0)).alias("key")
    )
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (7, "c"), (-1, "d")], "key long, name string"
    )
    joined_df = join_skewed(skewed_df, lookup_df, ["key"], ["id"])
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key")
    )
    partition_sizes = collect_row_counts(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < 0.7 * partition_sizes.total()
