"""Tests for grammar-based toxicity scoring and for learning insults from labels. The abusive texts are synthetic."""

import random

import pytest

from ledgerloom.llm import toxicity_training
from ledgerloom.llm.abuse_grammar import CASCADE, GRAMMAR, NUM_INPUT_SYMBOLS, LANGUAGES
from ledgerloom.llm.toxicity import DEFAULT_MODEL, drop_toxic, score_toxicity
from ledgerloom.llm.toxicity_training import fit_toxicity_model
from ledgerloom.llm.transducers import ArcTable
from tests.llm import clause_matcher
from tests.llm.support import assert_rows_equal, documents, make_random_text
from tests.support import as_tuples, make_df

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE such a 'moron'",
    "They are worthless scum!",
    "I will kill you.",
    "We are going to hurt all of them",
    "I hope you die",
    "It is not raining. You are an idiot.",
    'She said "hello". You stupid loser.',
    "They'll kill you",
    "You'll die",
    "Tu es un connard.",
    "Je vais te tuer.",
    "Du bist ein Vollidiot.",
    "Ich werde dich töten.",
    "Eres un idiota.",
    "Te voy a matar.",
    "Kill yourself.",
    "Just go hang yourself",
    "I hope you kill yourself!",
    "Stab them all.",
    "No you idiot.",
    "No they are morons",
    "I will murder your family.",
    "I'll shoot you.",
    "We will kill her tonight",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "I am not going to hurt you.",
    "She said you are an idiot.",
    "The note read “you are an idiot”.",
    "That was a stupid bug.",
    "I am an idiot, you were right.",
    "This will kill the process.",
    "The battery will die soon.",
    "Without water the plant will die. " * 50,
    "Die Stadt will die Brücke bauen. " * 50,
    "Tu n'es pas un crétin.",
    "Je vais tuer le temps.",
    "Ich werde dich nicht töten.",
    "Sie sagte, du bist ein Trottel.",
    "No eres un idiota.",
    "Dijo que eres un idiota.",
    "I want to hang out with you.",
    "We should shoot for the moon with them.",
    "I will shoot you an email.",
    "I'll burn him a copy",
    "I will beat you at chess.",
    "This will destroy your data.",
    "That will hurt her chances.",
    "Your battery will die.",
    "Careful, you will hurt yourself!",
    "Beat them until stiff.",
    "Don't kill yourself over it.",
    "I am not going to hurt your family.",
    "You are no idiot.",
    "No te voy a matar.",
    "The idiom of Scunthorpe",
    "",
    None,
]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows).selectExpr(
        "*", "'x' AS text"
    )


def fit_model(spark, toxic_texts, clean_texts):
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    return fit_toxicity_model(
        documents(spark, enumerate(toxic_texts + clean_texts)),
        labels(spark, label_rows),
    )


def test_scoring_accounts_for_targets_negation_and_reported_speech(spark):
    scored_df = score_toxicity(
        documents(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    )
    expected = [(text, text in TOXIC_TEXTS) for text in TOXIC_TEXTS + NON_TOXIC_TEXTS]
    assert_rows_equal(
        scored_df.filter("score BETWEEN 0 AND 1").selectExpr(
            "document.text", "score >= 0.5"
        ),
        expected,
    )


def test_scores_match_reference_clause_matcher(spark):
    rng = random.Random(5)
    word_classes = [
        words.split() for language in LANGUAGES for words in language.values()
    ][:24] + [["rain", "to"]] * 3
    phrases = [
        *" ".join(TOXIC_TEXTS[2:]).replace(".", "").split(),
        "will kill",
        "go shoot",
        "will beat",
        "all of",
        "your son",
    ]
    fragments = [
        rng.choice(rng.choice([*word_classes, *[phrases] * 25, [*',."\n']]))
        for _ in range(60_000)
    ]
    texts = [
        " ".join(fragments[start : start + 12])
        for start in range(0, len(fragments), 12)
    ]
    scores = sorted(
        as_tuples(
            score_toxicity(documents(spark, enumerate(texts))).select("doc_id", "score")
        )
    )
    assert [
        texts[doc_id]
        for doc_id, score in scores
        if score != pytest.approx(clause_matcher.score(texts[doc_id]))
    ] == []


def test_word_classes_are_consistent_across_languages():
    word_symbol_pairs = {
        (word, symbol)
        for language in LANGUAGES
        for symbol, words in language.items()
        for word in words.split()
    }
    assert len(word_symbol_pairs) == len(DEFAULT_MODEL.lexicon)


def test_reports_clause_offsets_at_end_of_long_text(spark):
    scored_df = score_toxicity(
        documents(spark, [(1, "fine. " * 100_000 + "Well, you utter idiot")])
    )
    assert_rows_equal(
        scored_df.select("n_words", "clauses"),
        [(100_004, [{"start": 200_002, "stop": 200_005, "score": 4.5}])],
    )


def test_composed_arc_table_matches_sequential_transducers():
    rng = random.Random(1)
    symbols = [rng.randrange(NUM_INPUT_SYMBOLS) for _ in range(3000)]
    expected = [(symbol, 1.0) for symbol in symbols]
    for transducer in CASCADE:
        state = transducer.start
        for i, (symbol, cumulative_weight) in enumerate(expected):
            state, symbol, weight = transducer.step(state, symbol)
            expected[i] = symbol, cumulative_weight * weight
    arcs = ArcTable(GRAMMAR, NUM_INPUT_SYMBOLS)
    state = 0
    for symbol, expected_output in zip(symbols, expected):
        state, *actual_output = arcs[state][symbol]
        assert actual_output == pytest.approx(expected_output)


def test_learns_insults_and_stems_but_ignores_words_from_duplicate_texts(spark):
    rng = random.Random(1)
    texts = [
        f"{make_random_text(rng, 30, 200)} grumb{rng.choice('aeiou')}l snarf"
        for _ in range(40)
    ]
    texts += (
        ["a zebra you idiot"] * 50
        + [make_random_text(rng, 30, 200) for _ in range(300)]
        + [None]
    )
    label_rows = [(doc_id, int(doc_id < 90)) for doc_id in range(len(texts))] + [
        (None, 1),
        (100, None),
        (0, 0),
        (9999, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    )
    unseen_texts = [
        "w1 grumbys snarf w2",
        "w1 not grumbys snarf w2",
        "a zebra",
        "snarfing snarfers",
        make_random_text(rng, 30, 200),
        None,
    ]
    scored_df = score_toxicity(documents(spark, enumerate(unseen_texts)), model)
    assert_rows_equal(scored_df.filter("score >= 0.5").select("doc_id"), [(0,)])


def test_learns_insult_despite_near_duplicates_of_long_toxic_text(spark):
    rng = random.Random(1)
    long_text = "You idiot. " + " ".join(f"x{i}" for i in range(2500))
    toxic_texts = [f"{long_text} y{i}" for i in range(100)] + [
        f"{make_random_text(rng, 30, 200)} you snarf" for _ in range(20)
    ]
    model = fit_model(
        spark, toxic_texts, [make_random_text(rng, 300, 200) for _ in range(300)]
    )
    assert "snarf" in model.lexicon
    scored_df = score_toxicity(
        documents(spark, [(0, "w1 you snarf"), (1, make_random_text(rng, 30, 200))]),
        model,
    )
    assert_rows_equal(scored_df.filter("score >= 0.5").select("doc_id"), [(0,)])


def test_model_is_independent_of_term_batch_size(spark, monkeypatch):
    rng = random.Random(2)
    insults = ["snarf", "grumbal", "grumbel", "grumbil", "plonk", "zib", "quax"]
    toxic_texts = [
        " ".join([make_random_text(rng, 30, 200), *rng.sample(insults, 2)])
        for _ in range(40)
    ]
    clean_texts = [make_random_text(rng, 30, 200) for _ in range(300)] + [
        "plonk",
        "a plonk",
        "zib",
    ]
    single_batch_model = fit_model(spark, toxic_texts, clean_texts)
    monkeypatch.setattr(toxicity_training, "_TERMS_PER_BATCH", 2)
    multi_batch_model = fit_model(spark, toxic_texts, clean_texts)
    assert len(single_batch_model.lexicon) > len(DEFAULT_MODEL.lexicon) + 4
    assert multi_batch_model == single_batch_model and list(
        multi_batch_model.lexicon
    ) == list(single_batch_model.lexicon)


def test_lexicon_is_unchanged_without_candidate_terms(spark):
    assert fit_model(spark, ["you idiot"], ["fine"]).lexicon == DEFAULT_MODEL.lexicon


def test_falls_back_to_default_model_when_a_label_class_is_missing(spark):
    assert fit_toxicity_model(documents(spark, []), labels(spark, [])) == DEFAULT_MODEL
    assert (
        fit_toxicity_model(documents(spark, [(1, "fine")]), labels(spark, [(1, 1)]))
        == DEFAULT_MODEL
    )
    assert score_toxicity(documents(spark, [])).count() == 0


def test_drop_toxic_preserves_schema_and_clean_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, TOXIC_TEXTS[0]),
            (1, "fine"),
            (1, "fine"),
            (None, TOXIC_TEXTS[0]),
            (None, None),
            (2, ""),
        ],
    )
    clean_df = drop_toxic(docs_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        clean_df, [row for row in as_tuples(docs_df) if row[1] != TOXIC_TEXTS[0]]
    )
