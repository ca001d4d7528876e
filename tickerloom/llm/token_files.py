"""Store token IDs in Arrow IPC files that a trainer can memory-map for random access.

Each file contains fixed-size record batches and a footer that indexes them. Each row is one
sequence:

    input_ids       fixed_size_list<uint16 or uint32>   concatenated token IDs of the documents
    attention_mask  fixed_size_list<bool>               false for padding at the end of a file
    documents       list<struct<doc_id, offset, n_tokens>>   documents starting in this sequence

The `manifest` Parquet table lists the files in order. Each task attempt uses unique file names,
and only the attempt that Spark commits is recorded in the manifest. A lost executor can therefore
leave orphan files, but never an invalid file in the manifest.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col

from tickerloom.errors import JobError
from tickerloom.frames import create_small_df
from tickerloom.llm.batches import (
    arrow_schema,
    binary_slices,
    lengths_to_offsets,
    run_bounds,
    slice_text_batches,
)
from tickerloom.llm.joins import ROW_KEY, select_keyed_texts, get_shuffle_partitions
from tickerloom.llm.tokenizer import Encoder, ship_encoder
from tickerloom.storage import files
from tickerloom.storage.scratch import scratch_scope, stage

_WRITTEN_FILES_SCHEMA = (
    "part long, file_no long, file string, n_documents long, n_tokens long"
)
_MANIFEST_SCHEMA = (
    "file string, start long, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DOCUMENT_STRUCT = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int32()), ("n_tokens", pa.int64())]
)
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class FileLayout:
    """Token file layout. Files roll over at a document boundary soon after `tokens_per_file`."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 1 << 26
    end_id: int = 2
    pad_id: int = 0


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: FileLayout = FileLayout(),
) -> DataFrame:
    """Tokenize all documents, write them in ascending `doc_id` order and return the manifest.

    `folder` must be on storage shared by the executors and must not already contain a manifest.
    A null or empty text produces only the EOS token, and long texts span multiple sequences. All
    rows are written, including duplicates. Null IDs sort first, and ties on `doc_id` are broken by
    text hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise JobError(f"{folder} already holds token files")
    encoder, id_type = ship_encoder(spark, tokenizer_path, layout.end_id)
    sorted_df = (
        select_keyed_texts(documents)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    with scratch_scope():
        files_df = _write_parts(
            sorted_df, _qualify_path(spark, folder), encoder, id_type, layout
        )
        n_sequences = ceil(col("n_tokens") / layout.sequence_length).alias(
            "n_sequences"
        )
        manifest = _with_start_offsets(stage(files_df, "token-files"))
        manifest = manifest.select(
            "file", "start", "n_documents", "n_tokens", n_sequences
        )
        manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per file. `start` is a global token offset, excluding padding."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset. `ids` holds little-endian uint32 token IDs.
    """
    base_uri = _qualify_path(spark, folder)
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with SequenceFile(f"{base_uri}/{entry['file']}") as sequences:
                for columns in sequences.documents(entry["start"]):
                    yield pa.record_batch(columns, schema=schema)

    manifest = read_manifest(spark, folder)
    n_tasks = max(1, min(manifest.count(), get_shuffle_partitions(spark)))
    return manifest.repartitionByRange(n_tasks, "start").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


class SequenceFile:
    """Random-access reader for a token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_file_system(uri)
        self._source = filesystem.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_index = self._reader.num_record_batches - 1
        self._length = (
            last_index * self._per_batch + self._reader.get_batch(last_index).num_rows
        )

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return one sequence's token IDs and attention mask as views into the file."""
        batch_index, row = divmod(range(self._length)[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self, start_offset: int) -> Iterator[list]:
        """Yield the output columns of `read_token_files` in chunks of about a million tokens."""
        table = self._reader.read_all()
        ids = pa.chunked_array([chunk.flatten() for chunk in table["input_ids"].chunks])
        doc_metadata = table["documents"].combine_chunks().flatten()
        offsets = lengths_to_offsets(doc_metadata.field("n_tokens").to_numpy())
        for start, end in pairwise(run_bounds(offsets[:-1] // _IDS_PER_READ)):
            bounds = offsets[start : end + 1]
            ids_uint32 = ids[bounds[0] : bounds[-1]].to_numpy().astype("<u4")
            yield [
                doc_metadata.field("doc_id")[start:end],
                start_offset + bounds[:-1],
                np.diff(bounds),
                binary_slices(ids_uint32, bounds - bounds[0]),
            ]


class _SequenceWriter:
    """Writer that appends documents to one file, buffering less than one batch of token IDs."""

    def __init__(self, sink: pa.NativeFile, id_type: str, layout: FileLayout) -> None:
        seq_len = layout.sequence_length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(np.dtype(id_type)), seq_len),
                "attention_mask": pa.list_(pa.bool_(), seq_len),
                "documents": pa.list_(_DOCUMENT_STRUCT),
            },
            metadata={"sequences_per_batch": str(layout.sequences_per_batch)},
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._layout = layout
        self._waiting_ids = np.empty(0, id_type)
        self._waiting_documents: deque[tuple[int, int | None, int]] = deque()
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        starts = (self.n_tokens + offsets[:-1]).tolist()
        self._waiting_documents.extend(zip(starts, doc_ids, np.diff(offsets).tolist()))
        self._waiting_ids = np.concatenate([self._waiting_ids, ids])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        tokens_per_batch = (
            self._layout.sequences_per_batch * self._layout.sequence_length
        )
        while len(self._waiting_ids) >= tokens_per_batch:
            self._write_batch(tokens_per_batch)

    def finish(self) -> None:
        if len(self._waiting_ids):
            self._write_batch(len(self._waiting_ids))
        self._writer.close()

    def _write_batch(self, count: int) -> None:
        seq_len = self._layout.sequence_length
        batch_start = self.n_tokens - len(self._waiting_ids)
        ids, self._waiting_ids = np.split(self._waiting_ids, [count])
        ids = np.pad(ids, (0, -count % seq_len), constant_values=self._layout.pad_id)
        doc_metadata: list[list[tuple]] = [[] for _ in range(len(ids) // seq_len)]
        while (
            self._waiting_documents
            and self._waiting_documents[0][0] < batch_start + count
        ):
            start, doc_id, n_tokens = self._waiting_documents.popleft()
            row, offset = divmod(start - batch_start, seq_len)
            doc_metadata[row].append((doc_id, offset, n_tokens))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < count), seq_len
            ),
            doc_metadata,
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))


def _write_parts(
    sorted_df: DataFrame,
    base_uri: str,
    encoder: Callable[[], Encoder],
    id_type: str,
    layout: FileLayout,
) -> DataFrame:
    schema = arrow_schema(_WRITTEN_FILES_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = _resolve_file_system(base_uri)
        filesystem.create_dir(folder)
        partition_id = TaskContext.get().partitionId()
        slices = slice_text_batches(batches)
        for file_no, first_batch in enumerate(slices):
            file_name = f"tokens-{partition_id:06d}-{file_no:04d}-{uuid4().hex}.arrow"
            with filesystem.open_output_stream(f"{folder}/{file_name}") as sink:
                writer = _SequenceWriter(sink, id_type, layout)
                for batch in chain([first_batch], slices):
                    writer.append(
                        batch["doc_id"].to_pylist(), *encoder().encode(batch["text"])
                    )
                    if writer.n_tokens >= layout.tokens_per_file:
                        break
                writer.finish()
            row = (
                partition_id,
                file_no,
                file_name,
                writer.n_documents,
                writer.n_tokens,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)

    return sorted_df.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA)


def _with_start_offsets(files_df: DataFrame) -> DataFrame:
    """Add each file's global token offset as `start`, collecting only one total per partition."""
    totals = sorted(files_df.groupBy("part").sum("n_tokens").collect())
    offsets = zip(
        (part for part, _ in totals), accumulate((n for _, n in totals), initial=0)
    )
    offsets_df = create_small_df(files_df.sparkSession, offsets, "part long, base long")
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("file_no")
    )
    start = col("base") + running_total - col("n_tokens")
    return files_df.join(broadcast(offsets_df), "part").withColumn("start", start)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    return files.resolve_path(spark, folder)[1].toString()


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
