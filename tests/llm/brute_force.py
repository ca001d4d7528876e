"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import combinations

import xxhash
from tokenizers import Tokenizer

from tests.llm.support import Document
from tickerloom.llm.tokenizer import vocabulary_path

_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def token_checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{_SPACE}]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def contamination(
    documents: list[Document], benchmark_items: list[Document]
) -> list[tuple]:
    """Return (id, word count, matched word count, matched item ids, contaminated) per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if item_terms := terms(text):
            for ngram in ngrams(item_terms, min(13, len(item_terms))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in documents:
        doc_terms = terms(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(ngrams(doc_terms, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(map(str, item_ids_by_ngram[ngram] - {None}))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_terms)
        results.append(
            (
                doc_id,
                len(doc_terms),
                len(hit_positions),
                tuple(sorted(matched_ids)),
                contaminated,
            )
        )
    return results


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams(tokens, 8))
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams(tokens, 8))
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, lower(text), 2, 12),
        ("access", "AKIA[A-Z0-9]+", text or "", 0, 18),
        ("hex", "[0-9a-f]+", text or "", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, search_text, group, min_length in rules
        for match in re.finditer(pattern, search_text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def kept_lines(
    documents: list[Document], indexed_docs: list[Document]
) -> list[list[str]]:
    """Return each document's remaining lines after line deduplication against `indexed_docs`."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_docs:
        for line in lower(text).split("\n"):
            doc_ids_by_line[line.strip(_SPACE)] |= {doc_id} - {None}

    def should_keep(doc_id: int | None, line: str) -> bool:
        key = lower(line).strip(_SPACE)
        return (
            len(key) < 40
            or len(doc_ids_by_line[key]) < 5
            or doc_id == max(doc_ids_by_line[key])
        )

    return [
        [line for line in (text or "").split("\n") if should_keep(doc_id, line)]
        for doc_id, text in documents
    ]


def simhash(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = ngrams(tokens, min(4, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = ("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
    return int("0" + "".join(majority_bits), 2)


def hamming_components(fingerprints: set[int], radius: int) -> list[set[int]]:
    components, unvisited = [], set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= radius
            }
            component.extend(neighbors)
            unvisited -= neighbors
        components.append(set(component))
    return components


def near_duplicates(documents: list[Document]) -> list[tuple]:
    """Return (id, fingerprint, lowest id in its near-duplicate group) per document."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in documents]
    min_id_by_fingerprint = {}
    for component in hamming_components({value for _, value in fingerprints}, 4):
        ids = {doc_id for doc_id, value in fingerprints if value in component} - {None}
        min_id_by_fingerprint |= dict.fromkeys(component, min(ids, default=None))
    return [
        (doc_id, f"{value:016x}", min_id_by_fingerprint[value])
        for doc_id, value in fingerprints
    ]


def jaccard_groups(
    documents: list[Document], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Compare all pairs and return (id, shingle count, lowest id in group, group size) per row."""
    tokenized_docs = [words(lower(text)) for _, text in documents]
    sets = [
        set(ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()
        for tokens in tokenized_docs
    ]
    groups = [{i} for i in range(len(sets))]
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_doc_ids = [{documents[i][0] for i in group} - {None} for group in groups]
    return [
        (doc_id, len(shingles), min(member_ids, default=None), len(group))
        for (doc_id, _), shingles, member_ids, group in zip(
            documents, sets, group_doc_ids, groups
        )
    ]
