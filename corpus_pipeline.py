"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns, regardless of name. Empty input yields empty output.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.errors import JobError
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.language_id import keep_languages
from tickerloom.llm.line_dedup import as_documents, deduplicate_lines
from tickerloom.llm.model_files import load_language_model, save_language_model
from tickerloom.llm.packing import pack_documents, unpack_sequences
from tickerloom.llm.queries import (
    PACKING_TOKENIZER,
    train_corpus_language_filter,
    read_corpus_table,
)
from tickerloom.llm.simhash import drop_near_duplicates
from tickerloom.llm.stage_results import load_or_compute_stage, get_path_version
from tickerloom.llm.tokenizer import vocabulary_path
from tickerloom.session import build_session
from tickerloom.storage.scratch import create_scratch_dir

log = logging.getLogger(__name__)

LANGUAGE_MODEL_FILE = "language_model.json"


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model_path: str | None = None,
    languages: Sequence[str] | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Filter documents to `languages` (default: all known) and fill in null `lang` values.

    The model is loaded from `model_path` if given, or trained on `lang` and saved to `save_to`.
    Texts are classified without truncation. Texts that are null, empty, contain no letters or match
    no known language are dropped. A null `doc_id` does not affect filtering, and duplicate rows get
    the same result. With no model and no training data, logs a warning and keeps every row.
    """
    model = (
        load_language_model(spark, model_path)
        if model_path
        else train_corpus_language_filter(docs)
    )
    if not (model.languages or languages):
        log.warning(
            "No language could be learnt, so no document is judged by its language"
        )
        return docs
    if save_to and not model_path:
        save_language_model(spark, model, save_to)
    return keep_languages(docs, model, languages)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in five or more documents, and update `n_chars`.

    Only the document with the highest id keeps such a line. Rows are retained even if all their
    lines are removed, and null text stays null. Texts are processed without truncation. Rows with
    the same id count as one document, and rows with a null id are not counted.
    """
    return as_documents(deduplicate_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each near-duplicate group.

    Texts are compared without truncation. Exact duplicate rows are also removed, and all null and
    empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Texts are searched without truncation, and null and empty texts are kept. Each row is evaluated
    on its own text, so duplicate rows get the same result and a null id has no effect.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per chunk, with its token `ids`.

    Null or empty text yields only the EOS token, and long text is split into as many chunks as
    needed. Duplicate rows and rows with a null id are all packed. The order of equal-length chunks
    is not guaranteed.
    """
    return unpack_sequences(pack_documents(docs, vocabulary_path(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet for the next stage to read.

    Outputs are written under `output_dir`, or the checkpoint directory by default. A rerun with
    the same inputs and options skips completed stages. The trained language model is saved with
    the outputs; a corpus with no `lang` labels requires such a saved model as `model_path`.
    """
    output_root = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    if not model_path and _is_unlabeled(docs):
        raise JobError(
            "no document has a lang to learn from, so name a saved language model"
        )
    input_paths = [
        f"{sf_dir}/documents.parquet",
        f"{sf_dir}/benchmark.parquet",
        model_path,
    ]
    run_config = {
        "inputs": [path and get_path_version(spark, path) for path in input_paths],
        "keep": languages,
    }
    stage_options = {
        "language_id": {
            "model_path": model_path,
            "languages": languages,
            "save_to": f"{output_root}/{LANGUAGE_MODEL_FILE}",
        }
    }
    for name, stage_fn in STAGES:
        compute = partial(stage_fn, spark, docs, sf_dir, **stage_options.get(name, {}))
        docs = load_or_compute_stage(
            spark, f"{output_root}/{name}", run_config, compute
        )
    return docs


def _is_unlabeled(docs: DataFrame) -> bool:
    if "lang" not in docs.columns:
        return True
    return docs.dropna(subset="lang").isEmpty() and not docs.isEmpty()


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--language-model", help="a saved model, instead of learning from lang"
    )
    parser.add_argument(
        "--languages", nargs="+", help="the languages to keep (default: all known)"
    )
    given = parser.parse_args()
    run(
        build_session(),
        given.data_dir,
        given.output_dir,
        given.language_model,
        given.languages,
    )
