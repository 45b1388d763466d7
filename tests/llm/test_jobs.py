"""End-to-end tests for the LLM jobs and the corpus pipeline on a realistic corpus."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.catalog import load_sql_statements
from ledgerloom.llm import jobs
from ledgerloom.llm.inputs import (
    read_input,
    train_toxicity_model,
    get_word_tokenizer_path,
)
from ledgerloom.llm.toxicity import score_toxicity
from tests.llm import brute_force
from tests.llm.support import assert_rows_equal, documents, make_overlapping_corpus
from tests.llm.test_toxicity import TOXIC_TEXTS, NON_TOXIC_TEXTS
from tests.support import as_tuples, assert_matches_sql, make_df

SQL = load_sql_statements(["llm"])


def read_parquet_rows(data_dir, name, *columns):
    return as_tuples(
        pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def length(spans):
    return sum(span["stop"] - span["start"] for span in spans)


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read_parquet_rows(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("name", SQL)
def test_matches_sql(spark, sample_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, sample_dir), SQL[name], sample_dir)


def test_decontamination(spark, sample_dir, docs):
    reference_rows = brute_force.contamination(
        docs, read_parquet_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            word_count,
            length(spans),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(spans),
        )
        for doc_id, word_count, spans, item_ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.decontamination(spark, sample_dir), expected)


def test_suffix_array_dedup(spark, sample_dir, docs):
    reference_rows = brute_force.find_repeated_bytes(docs, 400)
    expected = [
        (
            doc_id,
            size,
            length(spans),
            len(spans),
            sha256(deduped_bytes),
            spans,
            deduped_bytes.decode(errors="replace"),
        )
        for doc_id, size, spans, deduped_bytes in reference_rows
    ]
    assert_rows_equal(jobs.suffix_array_dedup(spark, sample_dir), expected)


def test_substring_dedup(spark, sample_dir, docs):
    reference_rows = brute_force.earlier_passages(docs)
    expected = [
        (doc_id, word_count, length(spans), sha256(deduped_text))
        for doc_id, word_count, spans, deduped_text in reference_rows
    ]
    assert_rows_equal(jobs.substring_dedup(spark, sample_dir), expected)


def test_simhash_dedup(spark, sample_dir, docs):
    assert_rows_equal(
        jobs.simhash_dedup(spark, sample_dir), brute_force.find_near_duplicates(docs)
    )


def test_exact_top_k(spark, sample_dir):
    embeddings = read_parquet_rows(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [int(64 * x // 1) for x in vector]) for vec_id, vector in embeddings
    ]
    queries = [row for row in vectors if row[0] % 20 == 0]
    assert_rows_equal(
        jobs.exact_top_k(spark, sample_dir),
        brute_force.find_top_matches(queries, vectors, 20),
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = as_tuples(jobs.language_id(spark, sample_dir))
    assert {row[:2] for row in predictions} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    }
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, held_out, language, _ in predictions
                if held_out
            ]
        )
        >= 0.99
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", "toxic"))
    predictions = as_tuples(jobs.toxicity(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    toxic, flagged = np.array(
        [
            (labels[row[0]], row[3])
            for row in predictions
            if row[1] and row[0] in labels
        ],
        bool,
    ).T
    assert flagged[toxic].mean() >= 0.85 and flagged[~toxic].mean() <= 0.01


def test_trained_toxicity_model_separates_toxic_from_non_toxic_texts(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    model = train_toxicity_model(read_input(spark, data_dir, "documents"), data_dir)
    scored_df = score_toxicity(
        documents(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS)), model
    )
    # The training labels mark even untargeted insults as toxic, so the fitted model flags them too.
    assert_rows_equal(
        scored_df.filter("score >= 0.5").select("document.text"),
        zip([*TOXIC_TEXTS, "That was a stupid bug."]),
    )


def collect_packed_token_ids(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, str(data_dir)).select(
        "doc_id", "piece", "ids"
    )
    pieces = sorted(as_tuples(packed_df), key=lambda row: row[1])
    return {
        doc_id: b"".join(row[2] for row in pieces if row[0] == doc_id)
        for doc_id, *_ in pieces
    }


def write_input_tables(spark, data_dir, docs, items):
    documents(spark, docs).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "item_id bigint, text string", items).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    make_df(spark, "doc_id bigint, toxic int", [(None, 1), (1, None)]).write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    # The insult and the quiz question are synthetic test data.
    question = "which of these ten words is the odd one out here"
    corpus = [
        row for row in make_overlapping_corpus(4) if row[0] not in (None, 2000)
    ] + [(3000, f"Quiz: {question}?")]
    edge_cases = [
        (-9, "You are an idiot. " + corpus[0][1]),
        corpus[1],
        (None, "a row without an id"),
    ]
    write_input_tables(spark, tmp_path, corpus + edge_cases, [(1, question)])

    canonical_ids = {
        component for _, _, component in brute_force.find_near_duplicates(corpus)
    }
    deduped_rows = brute_force.earlier_passages(
        [row for row in corpus if row[0] in canonical_ids] + edge_cases[-1:]
    )
    tokenizer = Tokenizer.from_file(get_word_tokenizer_path())
    expected = {
        doc_id: np.array([*tokenizer.encode(deduped_text).ids, 0], "<u4").tobytes()
        for doc_id, _, spans, deduped_text in deduped_rows
        if (deduped_text or not spans) and doc_id != 3000
    }
    assert (
        len(canonical_ids) < len(corpus)
        and collect_packed_token_ids(spark, tmp_path) == expected
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert collect_packed_token_ids(spark, tmp_path) == {}
