"""Deduplicate lines across documents using an incremental index that supports inserts and deletes.

The index consists of three Parquet tables:

    refs      change log (+1 and -1) of which documents contain which line keys
    counts    the exact document count per key, and the document that retains the line (`keeper`)
    filters   one cuckoo filter of duplicate keys per key shard

An update writes only the changed rows, as a new generation, and is committed when the manifest
`index.json` lists that generation. An interrupted update therefore has no effect.

References are bucketed by document and counts by key, so a small update reads only the relevant
pages. A larger one filters out unrelated rows during the scan, so they are still not shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    nullif,
    octet_length,
    pmod,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.errors import JobError
from tickerloom.frames import create_empty_df, get_latest_rows
from tickerloom.llm.batches import flatten_bytes, map_texts, run_bounds
from tickerloom.llm.cuckoo import CuckooFilter
from tickerloom.llm.expressions import bind_once
from tickerloom.llm.joins import (
    ROW_KEY,
    broadcast_if_small,
    salt_join_sides,
    join_null_safe,
    select_keyed_rows,
    select_keyed_texts,
    look_up,
    get_shuffle_partitions,
    prefilter_by_bitmap,
)
from tickerloom.llm.shelves import build_bucket_filter, bucketed_writer
from tickerloom.storage import files
from tickerloom.storage.scratch import (
    keeping_result_only,
    create_scratch_dir,
    scratch_scope,
    stage,
)

_FILTER_SCHEMA = "shard long, buckets long, room long, tags binary"
_TABLE_SCHEMAS = {
    "refs": "key binary, doc_id long, change int",
    "counts": "key binary, n_docs long, n_docs_before long, keeper long",
    "filters": f"{_FILTER_SCHEMA}, n_shards long",
}
_BUCKET_COLUMNS = {"refs": "doc_id", "counts": "key"}
_LINES_SCHEMA = "doc_id long, text_hash long, line_no int, key binary"


@dataclass(frozen=True)
class LineDedupRule:
    """Minimum key length (in code points) and document count for a line to be a duplicate.

    The key is the line with ASCII whitespace trimmed and ASCII letters lowercased.
    Only the document with the largest id retains its lines with that key.
    """

    min_chars: int = 40
    min_docs: int = 5


def deduplicate_lines(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Deduplicate a standalone corpus using a temporary index. See `LineIndex.deduplicate`."""

    @keeping_result_only
    def find_duplicate_lines() -> DataFrame:
        spark = documents.sparkSession
        return LineIndex(spark, create_scratch_dir(spark, "line-index"), rule).admit(
            documents
        )

    return _drop_lines(documents, find_duplicate_lines())


def as_documents(deduplicated: DataFrame) -> DataFrame:
    """Return the input rows with the deduplicated text, updating `n_chars` if present."""
    row = col("row").withField("text", col("text"))
    row_schema = deduplicated.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        n_chars = when(size("dropped") > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Return `doc_id` and the original `text`, rebuilt from only `text`, `n_lines` and `dropped`."""

    def attach_line_numbers(line_numbers: Column) -> Column:
        lines = F.slice(split("text", "\n"), 1, size(line_numbers))
        return zip_with(
            line_numbers, lines, lambda line_no, line: _numbered_line(line_no, line)
        )

    remaining_lines = bind_once(
        _remaining_line_numbers(col("n_lines"), col("dropped.line_no")),
        attach_line_numbers,
    )
    lines = sort_array(concat(remaining_lines, "dropped"))["line"]
    return deduplicated.select("doc_id", array_join(lines, "\n").alias("text"))


class LineIndex:
    """An incremental line index stored in a shared `index_dir`. Supports one writer at a time.

    The rule cannot change after the first update. `shards` is the initial shard count (default: one
    per shuffle partition), which grows whenever shards average over `keys_per_shard` duplicate keys.
    This bounds task memory: a task holds one shard's filter and, to build it, that shard's keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        rule: LineDedupRule = LineDedupRule(),
        shards: int = 0,
        keys_per_shard: int = 1 << 20,
    ) -> None:
        self._spark = spark
        self._folder = index_dir
        self._rule = rule
        self._shards = shards or get_shuffle_partitions(spark)
        self._keys_per_shard = keys_per_shard
        self._n_repeated = 0
        self._generations: list[str] = []
        if files.exists(spark, f"{index_dir}/index.json"):
            manifest = json.loads(files.read_text(spark, f"{index_dir}/index.json"))
            if manifest["rule"] != asdict(rule):
                raise JobError(
                    f"the index in {index_dir} was built with the rule {manifest['rule']}"
                )
            self._shards = manifest["shards"]
            self._generations = manifest["generations"]
            self._n_repeated = manifest["n_repeated"]

    @property
    def shards(self) -> int:
        """The number of filter shards that the duplicate keys are partitioned into."""
        return self._shards

    @scratch_scope()
    def insert(self, documents: DataFrame) -> None:
        """Index the lines of new documents. Inserts are idempotent.

        Rows with the same `doc_id` count as one document with the union of their lines, and rows
        with a null id are ignored. To update a document, delete it first.
        """
        self._insert_lines(stage(_line_keys(documents, self._rule), "line-keys"))

    def admit(self, documents: DataFrame) -> DataFrame:
        """`insert` the documents and return their `lines_to_drop`, in one pass over the texts."""
        lines = stage(_line_keys(documents, self._rule), "line-keys")
        is_initial_load = not self._generations
        self._insert_lines(lines)
        counts = (
            self._read("counts") if is_initial_load else self._stored("counts", lines)
        )
        return self._surplus_lines(lines, counts)

    @scratch_scope()
    def delete(self, documents: DataFrame) -> None:
        """Remove documents from the index by `doc_id`, as if they had never been inserted.

        Texts are not required, and unknown, null or duplicate ids are ignored. A full scan of the
        references runs only if a line's keeper is deleted while another document still contains it.
        """
        ids = documents.select(col("doc_id").cast("long"))
        refs = stage(
            _get_active_refs(self._refs_of(ids).join(ids, "doc_id", "left_semi")),
            "removed-refs",
        )
        generation_id, n_refs = uuid4().hex, refs.count()
        removed_refs = self._write(
            generation_id, "refs", refs.withColumn("change", lit(-1)), n_refs
        )
        keeper = nullif(col("keeper"), col("last_doc"))
        counts = stage(
            self._counts_after(removed_refs).withColumn("keeper", keeper),
            "lowered-counts",
        )
        orphaned_keys = counts.filter("keeper IS NULL AND n_docs > 0")
        if not orphaned_keys.isEmpty():
            active_refs = _get_active_refs(
                prefilter_by_bitmap(
                    self._read("refs", generation_id), orphaned_keys, "key"
                )
            )
            new_keepers = active_refs.groupBy("key").agg(F.max("doc_id").alias("heir"))
            counts = counts.join(new_keepers, "key", "left")
            counts = counts.withColumn("keeper", coalesce("keeper", "heir"))
        self._finish(generation_id, counts, n_refs)

    def compact(self) -> None:
        """Merge all generations into one. Directories no longer in `index.json` can be deleted."""
        generation_id = uuid4().hex
        refs = _get_active_refs(self._read("refs")).withColumn("change", lit(1))
        for table, df in (("refs", refs), ("counts", self.counts())):
            self._write(
                generation_id, table, df, self._read(table).count(), generation=0
            )
        self._write(
            generation_id,
            "filters",
            _with_shard_count(self._filters(), self._shards),
            generation=0,
        )
        self._publish([generation_id], self._shards, self._n_repeated)

    def counts(self) -> DataFrame:
        """Return `n_docs` and `keeper` for each `key` that occurs in at least one document."""
        return _get_latest_generation(self._read("counts"), "key").filter("n_docs > 0")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Remove the lines that the index marks as duplicates.

        For each input row, returns `doc_id`, the remaining `text`, the original `n_lines`, the
        `dropped` lines with their line numbers, and the input `row` as a struct to avoid column
        name collisions. A null or empty text counts as one empty line and is left unchanged; texts
        are never truncated. Duplicate rows get identical results, and a row with a null id is
        never the keeper. Empty input returns no rows, and an empty index drops nothing.
        """
        return _drop_lines(
            documents, keeping_result_only(self.lines_to_drop)(documents)
        )

    def lines_to_drop(self, documents: DataFrame) -> DataFrame:
        """Return the `line_numbers` to drop for each affected `doc_id` and `text_hash`.

        Line keys are probed against their shard's filter, and the few hits against the exact counts.
        """
        lines = stage(_line_keys(documents, self._rule), "line-keys")
        return self._surplus_lines(lines, self._stored("counts", lines))

    def _insert_lines(self, lines: DataFrame) -> None:
        refs = lines.select("key", "doc_id").dropna().distinct()
        refs = refs.join(
            _get_active_refs(self._refs_of(lines)), ["key", "doc_id"], "left_anti"
        )
        generation_id = uuid4().hex
        n_lines = lines.count()
        added_refs = self._write(
            generation_id, "refs", refs.withColumn("change", lit(1)), n_lines
        )
        counts = self._counts_after(added_refs).withColumn(
            "keeper", greatest("keeper", "last_doc")
        )
        self._finish(generation_id, counts, n_lines)

    def _surplus_lines(self, lines: DataFrame, counts: DataFrame) -> DataFrame:
        sharded_lines = lines.withColumn("shard", _shard_of_key(self._shards))
        candidates = _probe_filters(sharded_lines, self._filters(lines))
        duplicate_keys = self._repeated(counts).select(
            "key", "keeper", col("n_docs").alias("load")
        )
        return (
            look_up(
                candidates,
                stage(duplicate_keys, "repeated-lines"),
                ["key"],
                ["doc_id", "line_no"],
            )
            .filter(
                col("keeper").isNotNull() & ~col("keeper").eqNullSafe(col("doc_id"))
            )
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_set("line_no")).alias("line_numbers"))
        )

    def _counts_after(self, changes: DataFrame) -> DataFrame:
        """Return updated counts for the keys in `changes`, leaving `keeper` unchanged."""
        deltas = changes.groupBy("key").agg(
            F.sum("change").alias("change"), F.max("doc_id").alias("last_doc")
        )
        n_docs_before = coalesce("n_docs", lit(0))
        previous_counts = _get_latest_generation(self._stored("counts", changes), "key")
        return deltas.join(previous_counts, "key", "left").withColumns(
            {"n_docs_before": n_docs_before, "n_docs": n_docs_before + col("change")}
        )

    def _finish(self, generation_id: str, counts: DataFrame, n_rows: int) -> None:
        """Write the counts, update the filters for keys that crossed `min_docs`, and commit.

        If more shards are needed, all filters are rebuilt from the exact counts.
        """
        counts = self._write(generation_id, "counts", counts, n_rows)
        is_duplicate, was_duplicate = (
            col(name) >= self._rule.min_docs for name in ("n_docs", "n_docs_before")
        )
        key_changes = counts.filter(is_duplicate != was_duplicate).select(
            "key", is_duplicate.alias("enters")
        )
        duplicate_keys = self._repeated(self._read("counts", generation_id)).select(
            "key", is_duplicate.alias("enters")
        )
        n_repeated = self._n_repeated + (
            key_changes.agg(_net_key_change()).first().growth or 0
        )
        shards = self._shards
        filters = self._filters(key_changes)
        if n_repeated > shards * self._keys_per_shard:
            shards = 2 * n_repeated // self._keys_per_shard
            filters = create_empty_df(self._spark, _FILTER_SCHEMA)
            key_changes = duplicate_keys
        with scratch_scope():
            updated_filters = _update_changed_filters(
                filters, key_changes, duplicate_keys, shards
            )
            self._write(
                generation_id, "filters", _with_shard_count(updated_filters, shards)
            )
        self._publish([*self._generations, generation_id], shards, n_repeated)

    def _repeated(self, history: DataFrame) -> DataFrame:
        """Return current counts of duplicate keys. Only current or past duplicates are shuffled."""
        min_docs = self._rule.min_docs
        history = history.filter(
            (col("n_docs") >= min_docs) | (col("n_docs_before") >= min_docs)
        )
        return _get_latest_generation(history, "key").filter(col("n_docs") >= min_docs)

    def _filters(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current filters, restricted to the shards of `keys` if given."""
        history = self._read("filters").filter(col("n_shards") == self._shards)
        if keys is not None and self._generations:
            shards = keys.select(_shard_of_key(self._shards).alias("shard")).distinct()
            history = history.join(broadcast(shards), "shard", "left_semi")
        return _get_latest_generation(history.drop("n_shards"), "shard")

    def _refs_of(self, documents: DataFrame) -> DataFrame:
        """Read a superset of the documents' references, pruning generations outside their id range."""
        if not self._generations:
            return self._read("refs")
        in_id_range = col("doc_id").between(
            *documents.selectExpr("min(doc_id)", "max(doc_id)").first()
        )
        return self._stored("refs", documents).filter(in_id_range)

    def _stored(self, table: str, lookup_keys: DataFrame) -> DataFrame:
        """Read all rows for the documents or keys in `lookup_keys` and for a few false positives."""
        if not self._generations:
            return self._read(table)
        bucket_column = _BUCKET_COLUMNS[table]
        df = self._files(table, self._generations).filter(
            build_bucket_filter(lookup_keys, bucket_column)
        )
        return prefilter_by_bitmap(df.drop("shelf"), lookup_keys, bucket_column)

    def _read(self, table: str, *pending_generations: str) -> DataFrame:
        return self._files(table, [*self._generations, *pending_generations]).drop(
            "shelf"
        )

    def _files(self, table: str, generations: list[str]) -> DataFrame:
        schema = f"{_TABLE_SCHEMAS[table]}, generation int, shelf int"
        paths = [
            f"{self._folder}/{generation_id}/{table}" for generation_id in generations
        ]
        if not paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        generation_id: str,
        table: str,
        df: DataFrame,
        n_rows: int = 0,
        generation: int | None = None,
    ) -> DataFrame:
        """Write an uncommitted table and read it back. A bucketed table has at most `n_rows` rows."""
        generation = len(self._generations) if generation is None else generation
        columns = [field.split()[0] for field in _TABLE_SCHEMAS[table].split(",")]
        df = df.select(*columns, lit(generation).alias("generation"))
        writer = (
            bucketed_writer(df, _BUCKET_COLUMNS[table], n_rows)
            if table in _BUCKET_COLUMNS
            else df.write
        )
        writer.parquet(f"{self._folder}/{generation_id}/{table}")
        return self._files(table, [generation_id]).drop("shelf")

    def _publish(self, generations: list[str], shards: int, n_repeated: int) -> None:
        manifest = {
            "rule": asdict(self._rule),
            "shards": shards,
            "n_repeated": n_repeated,
            "generations": generations,
        }
        files.write_text(
            self._spark, f"{self._folder}/index.json", json.dumps(manifest)
        )
        self._generations, self._shards, self._n_repeated = (
            generations,
            shards,
            n_repeated,
        )


def _get_active_refs(refs: DataFrame) -> DataFrame:
    net_counts = refs.groupBy("key", "doc_id").agg(F.sum("change").alias("balance"))
    return net_counts.filter("balance > 0").drop("balance")


def _get_latest_generation(history: DataFrame, key: str) -> DataFrame:
    return get_latest_rows(history, [key], ["generation"]).drop("generation")


def _line_keys(documents: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return one row per line meeting `min_chars`, keyed by a 128-bit hash of the normalised line."""

    def hash_lines(batch: pa.RecordBatch) -> list:
        line_lists = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
        lines = pc.ascii_trim_whitespace(line_lists.flatten())
        eligible_indices = np.flatnonzero(
            pc.utf8_length(lines).to_numpy() >= rule.min_chars
        )
        row_indices = pc.list_parent_indices(line_lists).to_numpy()[eligible_indices]
        line_bytes = (
            lines.take(eligible_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return [
            batch["doc_id"].take(row_indices),
            batch["text_hash"].take(row_indices),
            eligible_indices - line_lists.offsets.to_numpy()[row_indices],
            [xxhash.xxh3_128_digest(line) for line in line_bytes],
        ]

    return map_texts(select_keyed_texts(documents), hash_lines, _LINES_SCHEMA)


def _shard_of_key(shards: int) -> Column:
    return pmod(xxhash64("key"), lit(shards))


def _with_shard_count(filters: DataFrame, shards: int) -> DataFrame:
    """Add `n_shards`, the shard count that the filters are valid for."""
    return filters.withColumn("n_shards", lit(shards).cast("long"))


def _net_key_change() -> Column:
    return expr("sum(if(enters, 1, -1)) AS growth")


def _update_changed_filters(
    filters: DataFrame, key_changes: DataFrame, duplicate_keys: DataFrame, shards: int
) -> DataFrame:
    """Apply the inserts and deletes in `key_changes` and return the affected filters.

    If a shard's filter is missing or lacks capacity, it is rebuilt from all its `duplicate_keys`.
    """
    key_changes, duplicate_keys = (
        df.withColumn("shard", _shard_of_key(shards))
        for df in (key_changes, duplicate_keys)
    )
    shard_growth = key_changes.groupBy("shard").agg(_net_key_change())
    affected_filters = stage(
        shard_growth.join(filters, "shard", "left"), "touched-filters"
    )
    has_capacity = coalesce(col("growth") <= col("room"), lit(False))
    rebuild_shards = broadcast(affected_filters.filter(~has_capacity).select("shard"))
    if not affected_filters.filter(~has_capacity).isEmpty():
        rebuild_keys = duplicate_keys.join(rebuild_shards, "shard", "left_semi")
        key_changes = key_changes.join(
            rebuild_shards, "shard", "left_anti"
        ).unionByName(rebuild_keys)
    cogrouped = key_changes.groupBy("shard").cogroup(
        affected_filters.filter(has_capacity).groupBy("shard")
    )
    return cogrouped.applyInArrow(_update_filter, _FILTER_SCHEMA)


def _to_filter_keys(keys: pa.Array) -> np.ndarray:
    return flatten_bytes(keys)[0].view("<u8")[::2]


def _update_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    keys = _to_filter_keys(changes["key"].combine_chunks())
    is_insert = changes["enters"].to_numpy()
    if stored.num_rows:
        cuckoo = CuckooFilter.from_bytes(
            stored["tags"][0].as_py(), stored["buckets"][0].as_py()
        )
    else:
        cuckoo = CuckooFilter.with_room_for(2 * len(keys))
    cuckoo.delete(keys[~is_insert])
    cuckoo.insert(keys[is_insert])
    state = {
        "buckets": [cuckoo.buckets],
        "room": [cuckoo.room],
        "tags": [cuckoo.to_bytes()],
    }
    return pa.table({"shard": changes["shard"][:1], **state})


def _probe_filters(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the lines whose key matches their shard's filter, including false positives.

    Each filter row sorts before its shard's lines, so they can be probed in a streaming pass. A
    shard skewed by a very frequent line is salted, with the filter replicated per salt (`lane`).
    """

    def probe_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuckoo = None
        for batch in batches:
            for start, end in pairwise(run_bounds(batch["shard"].to_numpy())):
                shard_rows = batch.slice(start, end - start)
                if shard_rows["tags"][0].is_valid:
                    tags = shard_rows["tags"][0].as_py()
                    buckets = shard_rows["buckets"][0].as_py()
                    cuckoo = CuckooFilter.from_bytes(tags, buckets)
                shard_rows = shard_rows.filter(shard_rows["tags"].is_null()).select(
                    [*ROW_KEY, "line_no", "key"]
                )
                yield shard_rows.filter(
                    cuckoo.contains(_to_filter_keys(shard_rows["key"]))
                )

    line_counts = lines.groupBy("shard").agg(count("*").alias("load"))
    filters = stage(filters.drop("room").join(line_counts, "shard"), "filter-loads")
    lines = lines.join(broadcast(filters.select("shard")), "shard", "left_semi")
    lines, filters = salt_join_sides(lines, filters, ["shard"], ["doc_id", "line_no"])
    return (
        lines.unionByName(filters, allowMissingColumns=True)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", col("tags").isNull())
        .mapInArrow(probe_partition, _LINES_SCHEMA)
    )


def _drop_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    lines_to_drop = broadcast_if_small(lines_to_drop, size("line_numbers"))
    text = col("row.text").cast("string")
    line_numbers = col("line_numbers")
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n"), lit("")))

    def build_remaining_text(lines: Column) -> Column:
        remaining_lines = transform(
            _remaining_line_numbers(size(lines), line_numbers),
            lambda line_no: lines[line_no],
        )
        return concat_ws("\n", remaining_lines)

    def get_dropped_lines(lines: Column) -> Column:
        return transform(
            line_numbers, lambda line_no: _numbered_line(line_no, lines[line_no])
        )

    def when_modified(value: Column, default: Column) -> Column:
        return when(line_numbers.isNotNull(), value).otherwise(default)

    return join_null_safe(
        select_keyed_rows(documents), lines_to_drop, ROW_KEY, "left"
    ).select(
        "doc_id",
        when_modified(bind_once(split(text, "\n"), build_remaining_text), text).alias(
            "text"
        ),
        (coalesce(n_newlines, lit(0)) + 1).alias("n_lines"),
        when_modified(bind_once(split(text, "\n"), get_dropped_lines), array()).alias(
            "dropped"
        ),
        "row",
    )


def _remaining_line_numbers(n_lines: Column, dropped_line_numbers: Column) -> Column:
    return array_except(sequence(lit(0), n_lines - 1), dropped_line_numbers)


def _numbered_line(line_no: Column, line: Column) -> Column:
    return struct(line_no.alias("line_no"), line.alias("line"))
