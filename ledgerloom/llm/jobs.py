"""Jobs that run the corpus operators on full tables in a data directory and return compact results for auditing.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``), ``benchmark`` (``item_id``,
``text``), ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import (
    chat,
    packing,
    prefix_trie,
    repeats,
    search,
    simhash,
    whitening,
)
from ledgerloom.llm import decontamination as winnowing
from ledgerloom.llm import passages as recompressed
from ledgerloom.llm.corpus import SPANS_LENGTH
from ledgerloom.llm.inputs import (
    LANGUAGE_HELD_OUT,
    TOXICITY_HELD_OUT,
    get_byte_tokenizer_path,
    read_input,
    train_toxicity_model,
    get_word_tokenizer_path,
)
from ledgerloom.llm.language import fit_language_model, identify_languages
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.toxicity import THRESHOLD, score_toxicity


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_input(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def decontamination(
    spark: SparkSession, data_dir: str, window: int = winnowing.WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that match the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_input(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return winnowing.find_contamination(docs, benchmark, window).selectExpr(
        "doc_id",
        "n_words",
        f"{SPANS_LENGTH} AS n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def chat_formatting(
    spark: SparkSession, data_dir: str, segment_turns: int = chat.SEGMENT_TURNS
) -> DataFrame:
    """Format each conversation as training text, with per-turn spans and a loss mask."""
    return chat.format_conversations(
        read_input(spark, data_dir, "conversations"), segment_turns=segment_turns
    )


def chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each conversation's turns and loss mask, as recovered from its formatted text."""
    return chat.compute_round_trip_digests(read_input(spark, data_dir, "conversations"))


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_length: int = repeats.MIN_LENGTH
) -> DataFrame:
    """Remove long byte sequences that occur more than once in the corpus from each document.

    ``removed_spans`` are byte ranges. If a span splits a multibyte character, ``kept_text`` has a replacement character.
    """
    return repeats.find_repeated_spans(
        read_input(spark, data_dir, "documents"), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{SPANS_LENGTH} AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans AS removed_spans",
        "make_valid_utf8(CAST(kept AS STRING)) AS kept_text",
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Assign each tokenized document, or chunk of a long document, to a position in a training sequence."""
    docs = read_input(spark, data_dir, "documents")
    return packing.pack_documents(
        docs,
        get_word_tokenizer_path(tokenizer_dir),
        capacity,
        word_level=True,
        keep_ids=keep_ids,
    )


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` matches among all embeddings for each one whose ID is a multiple of ``query_every``."""
    vectors = search.quantize(read_input(spark, data_dir, "embeddings"))
    return search.find_top_k_matches(
        vectors.filter(f"vec_id % {query_every} = 0"), vectors, k
    )


def simhash_dedup(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_input(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, window: int = recompressed.WINDOW_WORDS
) -> DataFrame:
    """Remove passages that appear in an earlier document, returning word counts and a digest of the remaining text."""
    docs = read_input(spark, data_dir, "documents")
    return recompressed.find_duplicate_passages(
        docs, window, keep_spacing=False
    ).selectExpr(
        "doc_id",
        "n_words",
        f"{SPANS_LENGTH} AS n_removed",
        "sha2(kept_text, 256) AS kept_sha256",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% held-out split."""
    docs = read_input(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        f"CAST(score >= {THRESHOLD} AS INT) AS predicted",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document grants, along with the sentences that matched."""
    return scan_licenses(read_input(spark, data_dir, "documents")).drop("document")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
    tokenizer_path: str | None = None,
    word_level: bool = False,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents with more than ``limit`` tokens.

    Uses the byte-level BPE vocabulary in ``tokenizer_dir`` unless ``tokenizer_path`` overrides it.
    """
    docs = read_input(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        tokenizer_path or get_byte_tokenizer_path(tokenizer_dir),
        word_level=word_level,
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit:d} AS over_limit"
    )


def conversation_trie(
    spark: SparkSession, data_dir: str, forks_table: str | None = None
) -> DataFrame:
    """Return each distinct conversation prefix with its subtree and the number of words saved by sharing it.

    ``forks_table`` optionally names a table in ``data_dir`` with ``conv_id``, ``base_id`` and ``head_turns``.
    """
    forks = None if forks_table is None else read_input(spark, data_dir, forks_table)
    return prefix_trie.with_ending_digests(
        prefix_trie.build_trie(read_input(spark, data_dir, "conversations"), forks)
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = whitening.DEFAULT_COMPONENTS
) -> DataFrame:
    """Project each embedding onto the leading principal components, each scaled to unit variance."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return whitening.whiten(
        embeddings, whitening.fit_whitening(embeddings, components)
    ).drop("deviation")
