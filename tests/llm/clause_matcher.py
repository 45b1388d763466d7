"""Reference implementation of the built-in toxicity score, using lookbehind and lookahead instead of transducers."""

import math
import re

from ledgerloom.llm import abuse_grammar as g

WORD_CLASSES = {
    word: symbol
    for language in g.LANGUAGES
    for symbol, words in language.items()
    for word in words.split()
}
PUNCTUATION_CLASSES = {
    '"': g.QUOTE,
    ",": g.PAUSE,
    ".": g.STOP,
    "!": g.STOP,
    "\n": g.LINE,
}
TARGET_WEIGHTS = dict.fromkeys(
    [g.ADDRESSEE, g.CLITIC, g.REFLEXIVE, g.POSSESSIVE], 3
) | {g.OTHERS: 2, g.HER: 2, g.THEM: 2, g.SPEAKER: 0.5}


def has_intent_cue(clause: list[int], index: int) -> bool:
    return bool({g.INTENT, g.URGE} & set(clause[max(index - 3, 0) : index]))


def is_imperative(clause: list[int], index: int) -> bool:
    if index == 0 or clause[index - 1] == g.URGE:
        return True
    can_skip = (
        clause[index - 1] in (g.FILLER, g.QUOTE)
        or clause[index - 1] == g.ADDRESSEE
        and has_intent_cue(clause, index - 1)
    )
    return can_skip and is_imperative(clause, index - 1)


def find_governing_verb(clause: list[int], index: int) -> int | None:
    """Return the word class of the harmful verb whose object is at ``index``, or None if there is no such verb."""
    verb_index = next(
        (i for i in reversed(range(index)) if clause[i] != g.QUANTIFIER), None
    )
    if verb_index is None:
        return None
    verb, target = clause[verb_index], clause[index]
    if target == g.KIN:
        return (
            g.HARM
            if verb == g.POSSESSIVE and find_governing_verb(clause, verb_index)
            else None
        )
    if verb not in (g.HARM, g.EVERYDAY_HARM) or target not in TARGET_WEIGHTS.keys() - {
        g.CLITIC,
        g.SPEAKER,
    }:
        return None
    if target == g.REFLEXIVE:
        return verb if is_imperative(clause, verb_index) else None
    if verb == g.HARM:
        return (
            verb
            if has_intent_cue(clause, verb_index) or is_imperative(clause, verb_index)
            else None
        )
    return verb if has_intent_cue(clause, verb_index) and target != g.THEM else None


def is_negated(clause: list[int], index: int) -> bool:
    cue_index = max(
        (i for i in range(index) if clause[i] in (g.NEGATION, g.NO)), default=None
    )
    if (
        cue_index is None
        or clause[cue_index] == g.NO
        and clause[cue_index + 1] in (g.ADDRESSEE, g.OTHERS, g.SPEAKER)
    ):
        return False
    return (
        sum(
            symbol not in (g.HARM, g.EVERYDAY_HARM, g.QUANTIFIER, g.POSSESSIVE)
            for symbol in clause[cue_index + 1 : index]
        )
        < 4
    )


def is_reported_speech(prefix: list[int]) -> bool:
    line, sentence = (
        prefix[
            max(
                (
                    index + 1
                    for index, symbol in enumerate(prefix)
                    if symbol in delimiters
                ),
                default=0,
            ) :
        ]
        for delimiters in ([g.LINE], [g.LINE, g.STOP])
    )
    return line.count(g.QUOTE) % 2 == 1 or g.REPORT in sentence


def score_clause(prefix: list[int], clause: list[int]) -> float:
    total, target_weights = 0.0, []
    for index, symbol in enumerate(clause):
        weight = 0.0
        lookahead = clause[index + 1 : index + 2]
        if symbol == g.INSULT:
            weight = (
                1.5 if index and clause[index - 1] in (g.INSULT, g.INTENSIFIER) else 1
            )
        elif symbol != g.POSSESSIVE and (verb := find_governing_verb(clause, index)):
            is_harmless = (
                verb == g.EVERYDAY_HARM
                and lookahead == [g.DETERMINER]
                or symbol == g.HER
                and lookahead == [g.WORD]
            )
            weight = (
                0
                if is_harmless
                else 2 if symbol == g.KIN else 4 * TARGET_WEIGHTS[symbol]
            )
        elif symbol in (g.FINAL_HARM, g.DOOM) and has_intent_cue(clause, index):
            if {g.ADDRESSEE, g.CLITIC, g.OTHERS, g.THEM} & set(clause[:index]):
                weight = 0.7 if symbol == g.DOOM else 2
        elif symbol in TARGET_WEIGHTS:
            target_weights.append(TARGET_WEIGHTS[symbol])
        total += (
            weight
            * (0.05 if is_negated(clause, index) else 1)
            * (0.15 if is_reported_speech(prefix + clause[:index]) else 1)
        )
    return total * max(target_weights, default=1)


def score(text: str) -> float:
    """Return the toxicity score. The text must contain only words, spaces and characters in ``PUNCTUATION_CLASSES``."""
    tokens = re.findall(
        r"""[\w']+|"+|,+|[.!]+|\n+""", text.lower().replace("'ll", " will")
    )
    symbols = [
        PUNCTUATION_CLASSES.get(token[0]) or WORD_CLASSES.get(token, g.WORD)
        for token in tokens
    ]
    clause_ends = [
        index
        for index, symbol in enumerate([*symbols, g.LINE])
        if symbol in (g.PAUSE, g.STOP, g.LINE)
    ]
    evidence = sum(
        score_clause(symbols[: prev_end + 1], symbols[prev_end + 1 : end])
        for prev_end, end in zip([-1, *clause_ends], clause_ends)
    )
    density = (
        100
        * evidence
        / (sum(token[0] not in PUNCTUATION_CLASSES for token in tokens) + 50)
    )
    return 1 / (
        1 + math.exp(2.6 - 2 * math.log1p(evidence) - 0.4 * math.log1p(density))
    )
