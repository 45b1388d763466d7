"""Load inputs for the corpus jobs and pipeline from a data directory and the environment."""

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.toxicity import ToxicityModel
from ledgerloom.llm.toxicity_training import fit_toxicity_model

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Predicates for the documents held out from each model's training set for evaluation. Null IDs are never held out.
LANGUAGE_HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 4 <=> 2)"
TOXICITY_HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 5 <=> 0)"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all of its columns, since a corpus may carry its own metadata."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the held-out split."""
    labels = read_input(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(f"NOT {TOXICITY_HELD_OUT}"))


def get_word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return _resolve_vocabulary_path(tokenizer_dir, WORD_TOKENIZER)


def get_byte_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return _resolve_vocabulary_path(tokenizer_dir, BYTE_TOKENIZER)


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)
