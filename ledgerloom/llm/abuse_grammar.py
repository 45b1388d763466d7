"""A finite-state grammar of abusive clauses, composed of five small transducers over word classes.

The first two rewrite insults and threats as ``ATTACK``. The next two down-weight an attack that is negated, quoted or
reported. The last rewrites the end of a clause as ``CLOSE``, weighted by the clause's target. A clause's score is
the sum of its attacks times that weight, so "you are an idiot" scores higher than "a stupid bug", while "you are not
an idiot" and "she said he is an idiot" score low.

Transducers have no lookahead. When the next word shows that an apparent direct object was not one, as in "shoot you an
email", the threat transducer emits ``RETRACT``, which cancels the last attack.
"""

from typing import NamedTuple

from ledgerloom.llm.transducers import Arc, Transducer, compose

NUM_INPUT_SYMBOLS = 29
(
    WORD,
    INSULT,
    INTENSIFIER,
    NEGATION,
    NO,
    REPORT,
    QUANTIFIER,
    DETERMINER,
    LINK,
    FILLER,
) = range(10)
INTENT, URGE, HARM, EVERYDAY_HARM, FINAL_HARM, DOOM = range(10, 16)
ADDRESSEE, CLITIC, REFLEXIVE, POSSESSIVE, OTHERS, HER, THEM, SPEAKER, KIN = range(
    16, 25
)
QUOTE, PAUSE, STOP, LINE, ATTACK, RETRACT, CLOSE = range(25, 32)
_CLAUSE_ENDS = (PAUSE, STOP, LINE)

# The words of each class, by language. A HARM verb precedes its object and a FINAL_HARM verb follows it. All texts share
# one lexicon, so cues that are common words in another language, such as German "du", are excluded. Insults in any
# language are also learned from labels. An EVERYDAY_HARM verb is usually benign, and a CLITIC is a form of the
# addressee that appears between "no" and its verb.
ENGLISH = {
    INSULT: """asshole assholes bastard bastards bitch cretin cretins degenerate dimwit disgusting dumbass idiot idiotic
        idiots imbecile imbeciles jackass loser losers lowlife moron moronic morons pathetic scum scumbag stupid vermin
        worthless""",
    INTENSIFIER: "absolute bloody complete damn fucking such total totally utter utterly",
    INTENT: "deserve deserves going gonna shall want will wish",
    URGE: "go hope must should",
    HARM: "choke hurt kill murder punch stab strangle torture",
    EVERYDAY_HARM: "beat burn destroy hang shoot",
    DOOM: "bleed die rot suffer",
    ADDRESSEE: "you you're",
    REFLEXIVE: "yourself yourselves",
    POSSESSIVE: "your",
    KIN: "brother children daughter face family father husband kids mother parents sister son throat wife",
    OTHERS: "he he's him people she she's they they're",
    HER: "her",
    THEM: "them",
    QUANTIFIER: "all both each every of one these those",
    DETERMINER: "a an another at my our over some the",
    LINK: "after and before for if in now today tomorrow tonight unless when with",
    FILLER: "just please",
    SPEAKER: "i i'm me myself",
    NEGATION: "ain't aren't can't cannot didn't doesn't don't hardly isn't never nobody not wasn't won't wouldn't",
    NO: "no",
    REPORT: "according alleged called claimed claims quoted reported said says shouted testified wrote yelled",
}
FRENCH = {
    INSULT: "abruti abrutie abrutis connard connards connasse crétin crétine crétins idiote imbécile imbéciles salaud salope",
    INTENSIFIER: "espèce putain",
    INTENT: "allons j'espère mérites vais vas veux",
    FINAL_HARM: "égorger étrangler frapper poignarder tabasser tuer",
    DOOM: "crever crèves mourir souffrir",
    ADDRESSEE: "t'es toi tu vous",
    CLITIC: "te",
    SPEAKER: "je moi",
    NEGATION: "jamais n'es n'est n'êtes pas",
    REPORT: "affirme crié déclaré dit selon",
}
GERMAN = {
    INSULT: "abschaum arschloch arschlöcher drecksau dummkopf hurensohn idioten idiotin schlampe trottel versager vollidiot",
    INTENSIFIER: "elende elender verdammte verdammter",
    INTENT: "hoffentlich sollst werde werden wirst",
    FINAL_HARM: "erschießen erstechen erwürgen foltern töten umbringen verprügeln",
    DOOM: "krepieren sterben verrecken",
    ADDRESSEE: "bist dich seid",
    SPEAKER: "ich mich",
    NEGATION: "kein keine keinen nicht nie niemals",
    REPORT: "behauptet behauptete nannte sagt sagte schrie schrieb",
}
SPANISH = {
    INSULT: "cabrón cabrones escoria estúpida estúpido estúpidos gilipollas idiota idiotas imbécil imbéciles pendejo",
    INTENSIFIER: "maldita maldito",
    INTENT: "mereces ojalá quiero vamos vas voy",
    FINAL_HARM: "apuñalar estrangular golpear matar torturar",
    DOOM: "morir mueras pudras sufrir",
    ADDRESSEE: "tú usted ustedes",
    CLITIC: "eres sois te",
    SPEAKER: "soy yo",
    NEGATION: "jamás nunca",
    NO: "no",
    REPORT: "afirmó dijo escribió gritó llamó según",
}
LANGUAGES = (ENGLISH, FRENCH, GERMAN, SPANISH)

INTENSIFIER_WEIGHT = 1.5
THREAT_WEIGHT = 2.0
ILL_WISH_WEIGHT = 0.7
# Small enough that a negated threat scores as harmless, even though a threat weighs as much as several insults.
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.15
TARGET_WEIGHTS = {None: 1.0, SPEAKER: 0.5, OTHERS: 2.0, ADDRESSEE: 3.0}
# The number of words after a cue that are within its scope.
INTENT_WINDOW = 3
NEGATION_WINDOW = 4

_TARGET_BY_SYMBOL = {
    **dict.fromkeys((ADDRESSEE, CLITIC, REFLEXIVE, POSSESSIVE), ADDRESSEE),
    **dict.fromkeys((OTHERS, HER, THEM), OTHERS),
    SPEAKER: SPEAKER,
}
_VICTIM_SYMBOLS = frozenset({ADDRESSEE, OTHERS, HER, THEM, POSSESSIVE})
_NO_VICTIMS = frozenset()
# These parts of a threat do not count against the window of a preceding negation.
_THREAT_CONTINUATION_SYMBOLS = (HARM, EVERYDAY_HARM, QUANTIFIER, POSSESSIVE)


class _ThreatState(NamedTuple):
    """Tracks the remaining intent window, whether a verb would be imperative, and whether a person was mentioned.

    ``objects`` are the classes that would complete a threat, and ``disproofs`` those that would retract the last one.
    """

    intent: int = 0
    commands: bool = True
    personal: bool = False
    objects: frozenset[int] = _NO_VICTIMS
    everyday: bool = False
    disproofs: frozenset[int] = _NO_VICTIMS


def _insult_transition(intensified: bool, symbol: int) -> Arc:
    if symbol == INSULT:
        return True, ATTACK, INTENSIFIER_WEIGHT if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _get_threat_objects(
    verb: int, has_intent: bool, is_imperative: bool
) -> frozenset[int]:
    """Return the object classes that make a verb a threat.

    "You will hurt yourself" is only a warning, and "beat them" is usually benign, as in a recipe with eggs.
    """
    victims = _VICTIM_SYMBOLS if has_intent else _NO_VICTIMS
    if verb == EVERYDAY_HARM:
        victims -= {THEM}
    elif is_imperative:
        victims = _VICTIM_SYMBOLS
    return victims | {REFLEXIVE} if is_imperative else victims


def _threat_transition(state: _ThreatState, symbol: int) -> Arc:
    """Match an intent or imperative followed by a harm verb with a person as direct object, or by an ill wish."""
    if symbol in _CLAUSE_ENDS:
        return _ThreatState(), symbol, 1.0
    keeps_imperative = (
        symbol in (FILLER, QUOTE) or symbol == ADDRESSEE and state.intent > 0
    )
    next_state = _ThreatState(
        intent=INTENT_WINDOW if symbol in (INTENT, URGE) else max(state.intent - 1, 0),
        commands=symbol == URGE or state.commands and keeps_imperative,
        personal=state.personal or symbol in (ADDRESSEE, CLITIC, OTHERS, THEM),
    )
    if symbol in state.disproofs:
        return next_state, RETRACT, 1.0
    if symbol in (HARM, EVERYDAY_HARM) and (
        objects := _get_threat_objects(symbol, state.intent > 0, state.commands)
    ):
        return (
            next_state._replace(objects=objects, everyday=symbol == EVERYDAY_HARM),
            symbol,
            1.0,
        )
    if symbol == QUANTIFIER:
        return (
            next_state._replace(objects=state.objects, everyday=state.everyday),
            symbol,
            1.0,
        )
    if symbol == POSSESSIVE and symbol in state.objects:
        return next_state._replace(objects=frozenset({KIN})), symbol, 1.0
    if symbol == KIN and symbol in state.objects:
        return next_state, ATTACK, THREAT_WEIGHT
    if symbol in state.objects:
        retract_symbols = frozenset(
            [DETERMINER] * state.everyday + [WORD] * (symbol == HER)
        )
        # Apply the target weight here: the object is rewritten, so the target transducer will not see it.
        weight = (
            THREAT_WEIGHT
            * TARGET_WEIGHTS[_TARGET_BY_SYMBOL[symbol]]
            / TARGET_WEIGHTS[SPEAKER]
        )
        return next_state._replace(disproofs=retract_symbols), ATTACK, weight
    if state.intent and state.personal and symbol in (FINAL_HARM, DOOM):
        return next_state, ATTACK, ILL_WISH_WEIGHT if symbol == DOOM else THREAT_WEIGHT
    return next_state, symbol, 1.0


def _negation_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Down-weight negated attacks. A "no" before a subject, as in "no you idiot", is a reply and not a negation."""
    window, after_no = state
    if symbol in (NEGATION, NO):
        next_window = NEGATION_WINDOW
    elif symbol in _CLAUSE_ENDS or after_no and symbol in (ADDRESSEE, OTHERS, SPEAKER):
        next_window = 0
    else:
        next_window = (
            window if symbol in _THREAT_CONTINUATION_SYMBOLS else max(window - 1, 0)
        )
    return (
        (next_window, symbol == NO),
        symbol,
        NEGATION_WEIGHT if window and symbol == ATTACK else 1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Down-weight quoted or reported attacks.

    A quotation ends at its closing quote or the end of the line. A reporting verb applies to the rest of its sentence.
    """
    quoted, reported = state
    weight = (
        REPORTED_SPEECH_WEIGHT if (quoted or reported) and symbol == ATTACK else 1.0
    )
    quoted = symbol != LINE and quoted != (symbol == QUOTE)
    reported = symbol == REPORT or reported and symbol not in (STOP, LINE)
    return (quoted, reported), symbol, weight


def _target_transition(person: int | None, symbol: int) -> Arc:
    if symbol in _CLAUSE_ENDS:
        return None, CLOSE, TARGET_WEIGHTS[person]
    if symbol in _TARGET_BY_SYMBOL and (
        person is None
        or TARGET_WEIGHTS[_TARGET_BY_SYMBOL[symbol]] > TARGET_WEIGHTS[person]
    ):
        person = _TARGET_BY_SYMBOL[symbol]
    return person, symbol, 1.0


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(_ThreatState(), _threat_transition),
    Transducer((0, False), _negation_transition),
    Transducer((False, False), _reported_speech_transition),
    Transducer(None, _target_transition),
)
GRAMMAR = compose(*CASCADE)
