"""Test encoding, packing and token files against the tokenizer library and with round trips."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import token_checksum, token_ids
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    needs_vocabularies,
    random_text,
    read_rows,
    collect_row_counts,
)
from tickerloom.errors import JobError
from tickerloom.llm import queries
from tickerloom.llm.packing import (
    PackingSettings,
    first_fit_decreasing,
    pack_documents,
    unpack_sequences,
)
from tickerloom.llm.queries import PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER
from tickerloom.llm.token_files import (
    FileLayout,
    SequenceFile,
    read_token_files,
    write_token_files,
)
from tickerloom.llm.tokenizer import Encoder, vocabulary_path

pytestmark = needs_vocabularies

_EDGE_CASE_FRAGMENTS = [
    *"aZ1 \n\t\r.,'!éΣς日🙂\u0301\u00a0\x85\u2003\x1c",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]


@cache
def _load_encoder(name: str) -> Encoder:
    return Encoder(Path(vocabulary_path(name)).read_text(encoding="utf-8"), 7, "<u2")


def _unpack_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = _load_encoder(name).encode(pa.array(texts, pa.string()))
    encoded = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert encoded == [token_ids(name, text, 7) for text in texts]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(vocabulary_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One line.\nAnother, too."
    config_json = json.dumps(config)
    ids, _ = Encoder(config_json, 7, "<u2").encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_str(config_json).encode(text).ids, 7]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bins: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        if not any(sum(items) + length <= 20 for items in bins):
            bins.append([])
        next(items for items in bins if sum(items) + length <= 20).append(length)
    assert [
        [part.length for part in items] for items in first_fit_decreasing(lengths, 20)
    ] == bins


def test_packing_includes_each_token_once_with_little_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids = token_ids(PACKING_TOKENIZER, text, 1)
        position = 0
        for piece in sorted(by_document[doc_id], key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            assert piece.ids_crc32 == token_checksum(
                ids[position : position + piece.length]
            )
            position += piece.length
        assert position == len(ids)
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert sum(piece.length for piece in pieces) >= 0.995 * 2048 * len(by_sequence)


def test_packs_edge_case_documents_into_padded_sequences_across_groups(
    spark, as_at_scale
):
    config = PackingSettings(sequence_length=100, pad_id=60_000, group_bytes=20_000)
    path = vocabulary_path(PACKING_TOKENIZER)
    sequences = pack_documents(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), path, config
    ).collect()
    assert len({row.sequence_id >> 32 for row in sequences}) > 5
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    token_counts = Counter()
    for row in sequences:
        ids = _unpack_ids(row.input_ids)
        assert ids[row.n_tokens :] == [60_000] * (100 - row.n_tokens)
        for piece in row.pieces:
            piece_ids = ids[piece.offset : piece.offset + piece.length]
            token_counts.update(
                (piece.doc_id, *entry) for entry in enumerate(piece_ids, piece.start)
            )
    assert token_counts == Counter(
        (doc_id, *entry)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for entry in enumerate(token_ids(PACKING_TOKENIZER, text, 1))
    )


def test_duplicates_are_distributed_across_groups_and_split_to_reduce_padding(spark):
    config = PackingSettings(sequence_length=100, group_bytes=30_000)
    duplicates_df = create_documents_df(spark, [(1, " the" * 54)] * 600)
    sequences = pack_documents(
        duplicates_df, vocabulary_path(PACKING_TOKENIZER), config
    ).collect()
    groups = Counter(row.sequence_id >> 32 for row in sequences)
    assert sum(row.n_tokens for row in sequences) == 600 * 55
    assert len(groups) == 5 and len(sequences) <= 330 + len(groups)


def test_packing_is_independent_of_partitioning(spark):
    documents_df = create_documents_df(
        spark, [(n, random_text(n, n % 7 * 5)) for n in range(80)]
    )
    path = vocabulary_path(PACKING_TOKENIZER)
    config = PackingSettings(64, group_bytes=3000)
    expected_df, actual_df = (
        pack_documents(documents_df.repartition(n), path, config) for n in (1, 3)
    )
    assert collect_row_counts(unpack_sequences(expected_df)) == collect_row_counts(
        unpack_sequences(actual_df)
    )


def test_token_files_round_trip_all_documents_in_order(spark, corpus_dir, corpus):
    rows = sorted(
        queries.token_file_contents(spark, corpus_dir).collect(), key=lambda r: r.start
    )
    encoded = [
        (doc_id, token_ids(TOKEN_FILE_TOKENIZER, text, 2)) for doc_id, text in corpus
    ]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(
        (doc_id, len(ids), token_checksum(ids)) for doc_id, ids in encoded
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    ids = [row.doc_id for row in rows]
    assert ids == [None, None, *sorted(ids[2:])]


def test_sharded_token_files_support_zero_copy_random_access(
    spark, as_at_scale, tmp_path
):
    documents = [(n, random_text(n, n * 37 % 90)) for n in range(300)]
    layout = FileLayout(sequence_length=16, sequences_per_batch=3, tokens_per_file=2000)
    output_dir = str(tmp_path / "token files")
    path = vocabulary_path(TOKEN_FILE_TOKENIZER)
    manifest_df = write_token_files(
        create_documents_df(spark, documents[::-1]), output_dir, path, layout
    )
    # Simulate a corrupt file left behind by a failed task attempt.
    Path(output_dir, "tokens-000000-0000-lost.arrow").write_bytes(b"ARROW1")
    expected = [token_ids(TOKEN_FILE_TOKENIZER, text, 2) for _, text in documents]
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, _unpack_ids(row.ids)) for row in rows] == list(
        enumerate(expected)
    )

    tokens = []
    manifest_entries = manifest_df.orderBy("start").collect()
    assert len(manifest_entries) > 4
    for entry in manifest_entries:
        with SequenceFile(f"{output_dir}/{entry.file}") as file:
            assert (len(file), len(tokens)) == (entry.n_sequences, entry.start)
            allocated_bytes = pa.total_allocated_bytes()
            reversed_sequences = [file[-n] for n in range(1, len(file) + 1)]
            assert pa.total_allocated_bytes() <= allocated_bytes
            for ids, mask in reversed(reversed_sequences):
                assert len(ids.to_numpy(zero_copy_only=True)) == len(mask) == 16
                tokens += ids.filter(mask).to_pylist()
    assert tokens == [token for ids in expected for token in ids]
    with pytest.raises(JobError, match="already holds"):
        write_token_files(
            create_documents_df(spark, documents), output_dir, path, layout
        )
