"""Grammar for detecting abusive clauses: ``(insult | threat) @ target @ negation @ reported speech``.

The input symbols are word classes. The first two transducers each tag one word of a clause as a
``MATCH``; the other three weight that match by its context.
"""

from collections.abc import Iterator

from tillstream.llm.transducers import Arc, Table, Transducer

OTHER = "other"
MATCH = "match"
QUOTE = "quote"
PAUSE = "pause"
INSULT = "insult"
HARM = "harm"
DOOM = "doom"
INTENT = "intent"
TARGET = "target"
LINK = "link"
NEGATION = "negation"
REPORT = "report"
SPEAKER, OPINION = "speaker", "opinion"

# A clause can only match if it contains a word from one of these classes.
TRIGGERS = (INSULT, HARM, DOOM)

# Manually curated lexicon per class: English, then a few German, French and Spanish words.
WORD_CLASSES = {
    INSULT: """asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot
        idiots imbecile jerk liar loser losers moron morons pathetic scum stupid trash ugly
        worthless arschloch dummkopf trottel abruti connard imbécile estúpido idiota imbécil""",
    HARM: "beat choke destroy hang hurt kill murder punch shoot stab strangle torture",
    DOOM: "bleed die rot suffer",
    INTENT: "deserve go going gonna hope ll must please shall should wanna want will",
    TARGET: "he her him she them they ya you yourself yourselves dich du toi tu vous eres tú usted",
    LINK: """a absolute all am an are be bloody complete damn fucking is just look m re really s
        so such to total utter very was were bist ein eine es êtes un una une""",
    NEGATION: "hardly never nobody not t kein keine nicht jamais pas no nunca",
    REPORT: """accused according called claimed quoted reported said says shouted told wrote yelled
        nannte sagte dit traité dijo llamó""",
    SPEAKER: "i ich je yo",
    OPINION: "believe mean think denke glaube crois pense creo pienso",
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
}

ALPHABET = (OTHER, *WORD_CLASSES)

# Context multipliers applied to a match's weight.
TARGETED, NEGATED, REPORTED = 3.0, 0.05, 0.15


def abuse_grammar() -> Table:
    """Compose the five transducers and compile them into one transition table."""
    insult = Transducer("before", _insult_transitions, lambda state: state == "after")
    threat = Transducer("opening", _threat_transitions, lambda state: state == "after")
    context = Transducer("idle", _target_transitions) @ Transducer(
        False, _negation_transitions
    )
    return (
        (insult | threat) @ context @ Transducer("own", _reported_speech_transitions)
    ).compile(ALPHABET)


def _insult_transitions(state: str, symbol: str) -> Iterator[Arc]:
    """Match any single insult word."""
    yield symbol, state, 1.0
    if state == "before" and symbol == INSULT:
        yield MATCH, "after", 1.0


def _threat_transitions(state: str, symbol: str) -> Iterator[Arc]:
    """Match an intent, command or wish to harm, as in "I will hurt you". Requires a target."""
    is_searching = state in ("opening", "before")
    if is_searching:
        allows_imperative = symbol in (PAUSE, QUOTE) or (state, symbol) == (
            "opening",
            LINK,
        )
        yield symbol, "opening" if allows_imperative else "before", 1.0
    elif state == "after" or symbol in (LINK, NEGATION):
        yield symbol, state, 1.0

    if is_searching and symbol in (INTENT, TARGET):
        yield symbol, "intended" if symbol == INTENT else "addressed", 1.0
    elif state in ("opening", "intended") and symbol == HARM:
        yield MATCH, "harming", 1.0
    elif state == "harming" and symbol == TARGET:
        yield symbol, "after", 1.0
    elif (state, symbol) in (("addressed", INTENT), ("intended", TARGET)):
        yield symbol, "dooming", 1.0
    elif state == "dooming" and symbol == DOOM:
        yield MATCH, "after", 1.0


def _target_transitions(state: str, symbol: str) -> Iterator[Arc]:
    """Upweight a match directly preceded or followed by a target, ignoring linking words."""
    if state == "done":
        yield symbol, state, 1.0
    elif (state, symbol) in (("addressed", MATCH), ("matched", TARGET)):
        yield symbol, "done", TARGETED
    elif symbol in (TARGET, MATCH):
        yield symbol, "addressed" if symbol == TARGET else "matched", 1.0
    elif symbol in (LINK, NEGATION, INTENT, INSULT):
        yield symbol, state, 1.0
    else:
        yield symbol, "done" if state == "matched" else "idle", 1.0


def _negation_transitions(negated: bool, symbol: str) -> Iterator[Arc]:
    """Downweight a match within the scope of a negation. A second negation cancels the first.

    The scope ends at the next unclassified word, comma or first-person pronoun. It extends across
    opinion verbs, as in "I do not think you are".
    """
    next_state = (
        not negated
        if symbol == NEGATION
        else negated and symbol not in (OTHER, PAUSE, SPEAKER)
    )
    yield symbol, next_state, NEGATED if negated and symbol == MATCH else 1.0


def _reported_speech_transitions(state: str, symbol: str) -> Iterator[Arc]:
    """Downweight a match in quotes or after a reporting verb, except first-person "I said"."""
    if symbol == QUOTE:
        yield symbol, "own" if state == "quoted" else "quoted", 1.0
    elif state in ("quoted", "reported"):
        yield symbol, state, REPORTED if symbol == MATCH else 1.0
    elif (state, symbol) == ("own", REPORT):
        yield symbol, "reported", 1.0
    else:
        yield symbol, "speaker" if symbol == SPEAKER else "own", 1.0
