"""A grammar for detecting abusive clauses, built from five weighted transducers over word classes.

The first two detect insults and threats and emit the corresponding symbols. The next two
down-weight them in negated or reported speech. The last applies a weight at the end of each
clause, based on whether the abuse has a target.
"""

from functools import reduce

from orderlens.llm.transducers import (
    TransitionTable,
    Transducer,
    compose,
    build_transition_table,
)

# English words and punctuation by class. More slurs, in any language, are learned from labelled text.
WORD_CLASSES = {
    "slur": "asshole assholes bastard bastards bitch cretin cretins dumbass idiot idiots imbecile "
    "imbeciles loser losers moron morons scum scumbag stupid",
    "copula": "am are is was were",
    "filler": "a an the so such just really very complete total",
    "violence": "beat burn destroy die hang hurt kill murder punch shoot stab strangle",
    "intent": "going gonna i'll must shall should we'll will",
    "target": "he her him she them they u you your yourself yourselves",
    "target_is": "he's she's they're you're",
    "negator": "aren't can't cannot don't isn't never nobody not wasn't weren't won't wouldn't",
    "reporter": "alleged called claimed claims quoted reported said says shouted told wrote",
    "quote": '"',
    "pause": ", : but",
    "stop": ". ; ! ?",
}
ALPHABET = ("word", *WORD_CLASSES, "break", "insult", "threat")
ABUSE = ("insult", "threat")
CLAUSE_ENDS = ("stop", "break")

_IN_PHRASE = 1.5
_THREAT = 0.4
_TARGETED = 3.0
_DENIED = 0.03
_REPORTED = 0.08
_TARGETED_THREAT = 15.0
_INTENT_REACH = _NEGATION_REACH = 3


def build_abuse_table() -> TransitionTable:
    """Compose the five transducers into one transition table. A line break resets the state."""
    return build_transition_table(reduce(compose, CASCADE), ALPHABET)


def _insult_transition(state: str, symbol: str) -> tuple[str, str, float]:
    """Tag slurs as insults, weighted higher in "you are such an idiot" or "stupid idiot"."""
    if symbol == "slur":
        return "phrase", "insult", _IN_PHRASE if state == "phrase" else 1.0
    if symbol == "target_is" or (state, symbol) in (
        ("person", "copula"),
        ("phrase", "filler"),
    ):
        return "phrase", symbol, 1.0
    return "person" if symbol == "target" else "other", symbol, 1.0


def _threat_transition(remaining_scope: int, symbol: str) -> tuple[int, str, float]:
    """Tag violence as a threat shortly after an intent word or as a clause-initial imperative."""
    if symbol == "violence" and remaining_scope:
        return 0, "threat", _THREAT
    if symbol == "intent":
        return _INTENT_REACH, symbol, 1.0
    return 1 if symbol in CLAUSE_ENDS else max(remaining_scope - 1, 0), symbol, 1.0


def _negation_transition(remaining_scope: int, symbol: str) -> tuple[int, str, float]:
    """Down-weight abuse for a few non-filler words after a negator, until a pause or clause end."""
    if symbol == "negator":
        return _NEGATION_REACH, symbol, 1.0
    if symbol == "pause" or symbol in CLAUSE_ENDS:
        return 0, symbol, 1.0
    if symbol in ABUSE:
        return remaining_scope, symbol, _DENIED if remaining_scope else 1.0
    return (
        remaining_scope if symbol == "filler" else max(remaining_scope - 1, 0),
        symbol,
        1.0,
    )


def _reported_speech_transition(state: str, symbol: str) -> tuple[str, str, float]:
    """Down-weight abuse inside quotation marks or after a reporting verb in the same clause."""
    if symbol == "quote":
        state = "own" if state == "quoted" else "quoted"
    elif symbol == "break" or (symbol == "stop" and state == "reported"):
        state = "own"
    elif symbol == "reporter" and state == "own":
        state = "reported"
    return state, symbol, _REPORTED if symbol in ABUSE and state != "own" else 1.0


def _target_transition(
    seen: tuple[bool, str], symbol: str
) -> tuple[tuple[bool, str], str, float]:
    """Up-weight clauses that contain both abuse and a target, in either order."""
    has_target, worst_abuse = seen
    if symbol in CLAUSE_ENDS:
        weight = {"insult": _TARGETED, "threat": _TARGETED_THREAT}.get(worst_abuse, 1.0)
        return (False, ""), symbol, weight if has_target else 1.0
    if symbol in ABUSE and worst_abuse != "threat":
        worst_abuse = symbol
    return (has_target or symbol in ("target", "target_is"), worst_abuse), symbol, 1.0


CASCADE = (
    Transducer("other", _insult_transition),
    Transducer(1, _threat_transition),
    Transducer(0, _negation_transition),
    Transducer("own", _reported_speech_transition),
    Transducer((False, ""), _target_transition),
)
