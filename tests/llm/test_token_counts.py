"""Tests that pre-token lookups give the same counts as tokenizing full texts. All texts here are synthetic."""

import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import jobs
from ledgerloom.llm.inputs import get_byte_tokenizer_path, get_word_tokenizer_path
from ledgerloom.llm.pre_tokens import TokenCountCache, PreTokenizer, concat_pre_tokens
from ledgerloom.llm.token_counts import (
    SentencePieceCounter,
    ByteLevelBPECounter,
    WordLevelCounter,
    count_tokens,
)
from tests.llm.support import (
    assert_rows_equal,
    documents,
    make_random_text,
    make_overlapping_corpus,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'!<\x00_aZéß語1²٣😀́",
    *"s t re ve m ll d S".split(),
    "  ",
    " '",
]
SPECIAL_FRAGMENTS = [
    "▁",
    "<s>",
    "</s>",
    "<unk>",
    "<|endoftext|>",
    "<|StartOfText|>",
    "Σ",
    "İ",
    " " * 20,
]
SPLITTER = PreTokenizer()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_byte_tokenizer_path())


def lengths(tokenizer: Tokenizer, texts: list[str | None]) -> list[int]:
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_pre_tokenizer_matches_reference_splits(tokenizer, texts):
    pre_tokens, offsets = SPLITTER.split([text.encode() for text in texts])
    actual = pre_tokens.strings().to_pylist()
    expected = [
        [
            text[start:stop]
            for _, (start, stop) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert [actual[start:stop] for start, stop in zip(offsets, offsets[1:])] == expected


def test_counts_match_tokenizer_across_unicode_range(tokenizer):
    rng = random.Random(1)
    characters = [
        chr(code_point)
        for code_point in [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    ]
    texts = [
        f"{rng.choice(TEXT_FRAGMENTS)}{character * 2}{rng.choice(TEXT_FRAGMENTS)} {character}x"
        for character in characters
    ]
    assert ByteLevelBPECounter(get_byte_tokenizer_path()).count(
        pa.array(texts)
    ).tolist() == lengths(tokenizer, texts)


def test_cache_lookup_matches_exact_keys_only():
    keys = [b"a", b"a\0", b"x" * 8, b"x" * 15, *(b"w%d" % i for i in range(1020))]
    values = np.arange(len(keys)) % 15 + 1
    cache = TokenCountCache(keys, values)
    assert cache.find(concat_pre_tokens(keys)).tolist() == values.tolist()
    assert not cache.find(
        concat_pre_tokens([b"a\0\0", b"\0", b"x" * 9, b"x" * 16, b"x" * 271, b"w1020"])
    ).any()


def test_encodes_only_cache_misses_and_bounds_cache_size(monkeypatch):
    counter = ByteLevelBPECounter(get_byte_tokenizer_path(), cache_entries=4)
    encoded = []
    counter.table = TokenCountCache([b" the"], np.array([1]))
    original_encoded_lengths = counter.encoded_lengths
    monkeypatch.setattr(
        counter,
        "encoded_lengths",
        lambda misses: encoded.extend(misses.to_pylist())
        or original_encoded_lengths(misses),
    )
    for text in [" the cat the cat", " cat the dog", " a b c", " c the cat"]:
        counter.count(pa.array([text]))
    assert encoded == [" cat", " dog", " a", " b", " c", " cat"]


@pytest.mark.parametrize(
    "bounds",
    [(), (0, 0, 0), (5, 7, 2000)],
    ids=["production", "no-tiers", "tiny-tiers"],
)
def test_edge_case_counts_are_independent_of_cache_sizes(spark, tokenizer, bounds):
    special_token_texts = [
        "<|endoftext|>",
        "a  <|endoftext|>'s <|endoftext|><|endoftext|> b",
        "<|endoftext",
        "!<|endoftext|>!",
    ]
    long_texts = [
        make_random_text(random.Random(1), 150_000),
        "z" * 200_000,
        " " * 5000 + "x",
    ]
    rows = [*make_overlapping_corpus(3), *enumerate(special_token_texts + long_texts)]
    counts = lengths(tokenizer, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), count, text)
        for (doc_id, text), count in zip(rows, counts)
    ]
    counts_df = count_tokens(documents(spark, rows), get_byte_tokenizer_path(), *bounds)
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "document.text"), expected
    )


def test_handles_invalid_utf8_and_empty_input(spark, tokenizer):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert_rows_equal(
        count_tokens(invalid_utf8_df, get_byte_tokenizer_path()).drop("document"),
        [(1, 2, *lengths(tokenizer, ["a�"]))],
    )
    assert_rows_equal(count_tokens(documents(spark, []), get_byte_tokenizer_path()), [])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        ByteLevelBPECounter(get_word_tokenizer_path())


def get_sentencepiece_model_path() -> str:
    return str(Path(get_byte_tokenizer_path()).with_name("piece_bpe_32k.model"))


@pytest.fixture(scope="module", params=["pieces", "words"])
def other_vocabulary(request):
    """Return a counter, its job kwargs, and a reference function that tokenizes full texts with the upstream library."""
    if request.param == "words":
        path = get_word_tokenizer_path()
        word_tokenizer = Tokenizer.from_file(get_word_tokenizer_path())
        word_tokenizer.no_truncation()
        word_tokenizer.no_padding()
        return (
            WordLevelCounter(path),
            {"tokenizer_path": path, "word_level": True},
            lambda texts: lengths(word_tokenizer, texts),
        )
    path = get_sentencepiece_model_path()
    model = SentencePieceProcessor(model_file=get_sentencepiece_model_path())
    return (
        SentencePieceCounter(path),
        {"tokenizer_path": path},
        lambda texts: [len(model.encode(text or "")) for text in texts],
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS + SPECIAL_FRAGMENTS), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_sentencepiece_and_word_level_counts_match_reference(other_vocabulary, texts):
    counter, _, reference_counts = other_vocabulary
    assert counter.count(pa.array(texts, pa.string())).tolist() == reference_counts(
        texts
    )


def test_sentencepiece_and_word_level_counts_on_edge_cases_and_sample_data(
    spark, sample_dir, other_vocabulary
):
    _, job_kwargs, reference_counts = other_vocabulary
    rows = [
        *make_overlapping_corpus(3),
        *enumerate(
            [
                make_random_text(random.Random(1), 50_000),
                "z" * 20_000,
                " " * 5000,
                "a ",
                *SPECIAL_FRAGMENTS,
            ]
        ),
    ]
    ids, texts = zip(*rows)
    assert_rows_equal(
        count_tokens(documents(spark, rows), **job_kwargs).select("doc_id", "n_tokens"),
        [*zip(ids, reference_counts(texts))],
    )
    assert_rows_equal(count_tokens(documents(spark, []), **job_kwargs), [])
    ids, texts = (
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert_rows_equal(
        jobs.token_counts(spark, sample_dir, **job_kwargs).select("doc_id", "n_tokens"),
        [*zip(ids, reference_counts(texts))],
    )


def test_rejects_vocabularies_with_context_dependent_tokens(tmp_path):
    # Deliberately modify a copy of the model so that one piece spans a word boundary.
    modified_model_path = tmp_path / "altered.model"
    modified_model_path.write_bytes(
        Path(get_sentencepiece_model_path())
        .read_bytes()
        .replace("▁because".encode(), "▁be▁se".encode())
    )
    with pytest.raises(ValueError, match="single words"):
        SentencePieceCounter(str(modified_model_path))
    with pytest.raises(ValueError, match="white space"):
        WordLevelCounter(get_byte_tokenizer_path())


def test_job_counts_all_documents_without_shuffle(spark, sample_dir, tokenizer, capsys):
    ids, texts = (
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    counts_df = jobs.token_counts(spark, sample_dir)
    expected = zip(ids, texts, lengths(tokenizer, texts))
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len((text or "").encode()), count, count > 512)
            for doc_id, text, count in expected
        ],
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
