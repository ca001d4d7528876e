"""Encode texts as token ids using a `tokenizers` tokenizer file.

A BPE tokenizer never merges across pre-tokenizer boundaries, and words repeat throughout a corpus.
Texts are therefore split at guaranteed pre-tokenizer boundaries, and each worker encodes a word
once and caches the result. The ids are identical to those from encoding the full text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickerloom.errors import JobError
from tickerloom.llm.batches import (
    WordCache,
    split_texts,
    cache_per_worker,
    configure_arrow_batch_size,
)

# Split pattern used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_STRINGS_PER_CALL = 4096


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def ship_encoder(
    spark: SparkSession, path: str, end_id: int
) -> tuple[Callable[[], Encoder], str]:
    """Distribute a tokenizer file to the workers so they do not need a local copy.

    Returns a function that tasks call to get their encoder, and the smallest dtype for the ids.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = "<u2" if max_id < 1 << 16 else "<u4"
    configure_arrow_batch_size(spark)
    return (
        cache_per_worker(spark, partial(Encoder, tokenizer_json, end_id, id_dtype)),
        id_dtype,
    )


class Encoder:
    """Encodes batches of texts without special tokens and appends `end_id` to each text."""

    def __init__(self, tokenizer_json: str, end_id: int, id_dtype: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _supports_wordwise_encoding(json.loads(tokenizer_json))
        self._end_id = end_id
        self._lists = pa.large_list(pa.from_numpy_dtype(np.dtype(id_dtype)))
        self._memo = WordCache(self._encode_each)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts count as empty."""
        if self._wordwise:
            words, word_offsets = split_texts(texts, _word_start_mask)
            cached_ids, cache_indices = self._memo.look_up(words)
            id_lists = cached_ids.take(cache_indices)
            offsets = id_lists.offsets.to_numpy()[word_offsets]
        else:
            id_lists = self._encode_each(texts.fill_null(""))
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        chunks = [pa.array([], self._lists)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings.slice(start, _STRINGS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._lists)
            )
        return pa.concat_arrays(chunks)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark word starts: whitespace after visible text, "." or "," after a letter, and new lines."""
    is_graphic = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_newline = data == ord("\n")
    # These lead bytes start the two-byte characters U+00C0 to U+07FF, none of which is whitespace.
    ends_visible = is_graphic.copy()
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    starts = np.zeros(len(data), bool)
    starts[1:] = ends_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    starts[1:] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    starts[2:] |= ends_visible[:-2] & is_newline[1:-1] & is_graphic[2:]
    return starts


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the tokenizer is known to split at every `_word_start_mask` boundary."""
    normalizers = _flatten_steps(config["normalizer"], "normalizers")
    splitters = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    byte_level = [
        s for s in splitters if s["type"] == "ByteLevel" and not s["add_prefix_space"]
    ]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and all(step == _WORD_SPLIT or step in byte_level for step in splitters)
        and any(
            step == _WORD_SPLIT or step.get("use_regex", True) for step in splitters[:1]
        )
        and not config["model"].get("dropout")
        and all(_is_single_word_token(token) for token in config["added_tokens"])
    )


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _is_single_word_token(token: dict) -> bool:
    if token["lstrip"] or token["rstrip"] or token["single_word"]:
        return False
    return (
        "\n" not in token["content"]
        and not _word_start_mask(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
    )
