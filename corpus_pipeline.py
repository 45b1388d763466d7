"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory, which contains the ``labels``
and ``benchmark`` inputs. All stages but the last preserve the input schema, including any columns besides ``doc_id``
and ``text``. Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.inputs import (
    read_input,
    train_toxicity_model,
    get_word_tokenizer_path,
)
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.passages import drop_duplicate_passages
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.toxicity import drop_toxic
from ledgerloom.plans.scratch import ScratchSpace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Null and empty texts are kept; duplicate rows are treated alike."""
    return drop_toxic(
        docs, train_toxicity_model(read_input(spark, sf_dir, "documents"), sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id, and drop rows left empty.

    Null and blank texts and rows with a null id are unchanged. Rows sharing an id are not deduplicated against each other.
    """
    return drop_duplicate_passages(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Null and empty texts are kept; duplicate rows are treated alike."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, duplicates included, into 2048-token sequences. A null or empty text yields only the end token."""
    return pack_documents(docs, get_word_tokenizer_path(), word_level=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in shared scratch storage."""
    scratch = ScratchSpace(spark, "corpus", release_shuffles=True)
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), replacing=docs)
    return docs
