"""Tests that the fingerprint trie matches a trie built from the reconstructed texts. All chat turns are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.prefix_trie import build_trie, with_ending_digests
from ledgerloom.llm.sequence_hashes import EMPTY_FINGERPRINT, SequenceHasher
from tests.llm import brute_force
from tests.llm.support import assert_rows_equal
from tests.support import as_tuples, make_df

CONFLICTING_COLUMNS = (
    "depth",
    "position",
    "item",
    "content",
    "size",
    "source_id",
    "base_id",
    "leader",
)


def conversations(spark, rows):
    turns_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)
    return turns_df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def make_forks_df(spark, rows):
    return make_df(
        spark, "conv_id bigint, base_id bigint, head_turns int", rows
    ).selectExpr("*", "0 AS turns", "0 AS fork")


def assert_matches_brute_force(spark, rows, forks, **options):
    forks_df = make_forks_df(
        spark, [(conv_id, *fork) for conv_id, fork in forks.items()]
    )
    trie = build_trie(conversations(spark, rows), forks_df, **options)
    assert_rows_equal(with_ending_digests(trie), brute_force.prefix_trie(rows, forks))


def test_builds_expected_nodes_and_endings(spark):
    texts_by_conv_id = {
        1: ["hi there", "a"],
        2: ["hi there", "b c d"],
        3: ["replaced", "b c d", "e"],
        4: ["hi there"],
        5: ["gone"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_conv_id.items()
        for turn, text in enumerate(texts)
    ]
    forks = [
        (3, 1, 1),
        (3, 2, 2),
        (5, None, 1),
        (4, 5, None),
        (2, 5, -1),
        (9, 1, 1),
        (None, 1, 1),
    ]
    trie = build_trie(
        conversations(spark, [*rows, (None, 0, "user", "stray")]),
        make_forks_df(spark, forks),
    )
    root_node = (1, 0, None, 5, 1, 2, 9)
    greeting_node = (1, 1, 1, 4, 2, 2, 9)
    assert_rows_equal(
        trie.nodes,
        [
            root_node,
            greeting_node,
            (1, 2, 1, 1, 0, 1, 0),
            (2, 2, 1, 2, 1, 1, 3),
            (3, 3, 2, 1, 0, 1, 0),
        ],
    )
    assert_rows_equal(
        trie.endings, [(1, 1, 2), (2, 2, 2), (3, 3, 3), (4, 1, 1), (5, 1, 0)]
    )


def test_matches_brute_force_with_nulls_ties_and_missing_bases(spark):
    rng = random.Random(1)
    messages = [
        ("u", "x"),
        ("u", "x"),
        ("u", "y z\tw"),
        ("ux", ""),
        ("ux", None),
        (None, "ux"),
        ("", "ux"),
        ("u", "é\xa0é"),
    ]
    rows = [
        (conv_id, rng.choice([None, -3000, 0, 1, 1, 2, 5000]), *rng.choice(messages))
        for conv_id in range(-20, 400)
        for _ in range(rng.randrange(7))
    ]
    assert_matches_brute_force(
        spark,
        rows + rows[:40],
        {
            conv_id: (rng.randrange(-25, 10), rng.randrange(6))
            for conv_id in range(0, 400, 2)
        },
    )


def test_handles_long_texts_long_conversations_and_many_duplicates(spark):
    duplicate_rows = [
        (conv_id, 0, "user", "hello") for conv_id in range(-5000, 25_000, 3)
    ]
    long_conversation_rows = [
        (conv_id, turn, "user", f"turn {turn % 7}")
        for conv_id in (2, 5)
        for turn in range(4200 + conv_id)
    ]
    long_text_rows = [
        (conv_id, 0, "user", "word " * 200_000 + suffix)
        for conv_id, suffix in ((8, "a"), (11, "a"), (14, "b"))
    ]
    assert_matches_brute_force(
        spark,
        [
            *duplicate_rows,
            *long_conversation_rows,
            *long_text_rows,
            (17, 0, "user", "replaced"),
        ],
        {17: (2, 4100), 5: (2, 4097)},
    )


def test_detects_hash_collision_and_retries_with_next_seed(spark):
    rows = [
        (conv_id, turn, "user", f"text {conv_id * turn}")
        for conv_id in range(40)
        for turn in range(2)
    ]
    colliding_hasher = SequenceHasher(0, prime=2)
    with pytest.raises(RuntimeError, match="same fingerprint"):
        build_trie(conversations(spark, rows), attempts=[colliding_hasher])
    assert_matches_brute_force(
        spark, rows, {}, attempts=[colliding_hasher, SequenceHasher(1)]
    )


def test_fingerprints_form_non_commutative_monoid(spark):
    hasher = SequenceHasher(7)
    items_df = spark.range(50).selectExpr(
        *(f"{hasher.of_item('id', repr(name))} AS {name}" for name in "xyz"),
        f"{EMPTY_FINGERPRINT} AS e",
    )
    pairs_df = items_df.selectExpr(
        "*",
        *(
            f"{hasher.product(*pair)} AS {pair}"
            for pair in ("xy", "yx", "yz", "ex", "xe")
        ),
    )
    laws_expr = f"{hasher.product('xy', 'z')} = {hasher.product('x', 'yz')} AND ex = x AND xe = x AND xy != yx"
    assert as_tuples(pairs_df.selectExpr(laws_expr).distinct()) == [(True,)]


@pytest.mark.parametrize("rows", [[], [(7, None, None, None)]], ids=["empty", "alone"])
def test_empty_and_single_row_tables(spark, rows):
    assert_matches_brute_force(spark, rows, {})


def test_job_matches_brute_force_without_forks(spark, sample_dir):
    rows = as_tuples(
        pq.read_table(
            f"{sample_dir}/conversations.parquet",
            columns=["conv_id", "turn", "role", "text"],
        )
    )
    assert_rows_equal(
        jobs.conversation_trie(spark, sample_dir), brute_force.prefix_trie(rows, {})
    )
