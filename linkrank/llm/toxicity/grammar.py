"""Grammar for abusive clauses, composed from five small transducers over word classes.

The insult and threat transducers select one word of a clause and rewrite it as abuse; each possible selection is
a path. The target, negation and reported-speech transducers weight the path by that word's context. The score of a
clause is the sum over its paths: "you are an idiot" scores higher than "idiot", which scores higher than
"he is not an idiot", and "kill" scores in "I will kill you" but not in "kill the process".
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce

from linkrank.llm.toxicity.lexicon import (
    FUNCTION_WORDS,
    INSULT,
    INTENT,
    LINK,
    NEGATION,
    QUOTE,
    REPORT,
    TARGET,
    VIOLENCE,
    VIOLENT_VERBS,
    WORD,
    WordMatcher,
    lower_case,
)
from linkrank.llm.toxicity.transducer import Arc, Transducer

INTENT_WEIGHT = 2.0
TARGET_WEIGHT = 2.0
NEGATED_WEIGHT = 0.15
REPORTED_WEIGHT = 0.2

ABUSE = "abuse"
ALPHABET = (
    WORD,
    LINK,
    QUOTE,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    ABUSE,
)

_CLAUSE = re.compile(r"""[^\s.!?;][^.!?;\n]*(?:[.!?;]+["”»]*)?""")
_TOKEN = re.compile(r"""\w+(?:'(?:t|s|re|ll)\b)?|["“”„«»]""")
_WORD_TO_SYMBOL = {
    word: symbol for symbol, words in FUNCTION_WORDS.items() for word in words.split()
}
_THREAT_TRIGGERS = [(verb, VIOLENCE, 1.0) for verb in VIOLENT_VERBS]


def _insult_arcs(picked: bool, symbol: str) -> Iterator[Arc]:
    """Yield arcs that rewrite at most one insult as abuse."""
    yield symbol, 1.0, picked
    if symbol == INSULT and not picked:
        yield ABUSE, 1.0, True


def _threat_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Yield arcs that rewrite one violent verb followed by a target as abuse, if no insult was selected."""
    if state == "done":
        if symbol != ABUSE:
            yield symbol, 1.0, "done"
    elif state == "needs victim":
        if symbol in (TARGET, LINK):
            yield symbol, 1.0, "done" if symbol == TARGET else state
    elif symbol == ABUSE:
        yield symbol, 1.0, "done"
    else:
        has_intent = (
            symbol == INTENT or state == "intends" and symbol in (LINK, NEGATION)
        )
        yield symbol, 1.0, "intends" if has_intent else "open"
        if symbol == VIOLENCE:
            yield ABUSE, INTENT_WEIGHT if state == "intends" else 1.0, "needs victim"


def _target_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Yield arcs that upweight abuse with a target just before or after it."""
    if state == "done":
        yield symbol, 1.0, "done"
    elif state == "after abuse":
        yield symbol, TARGET_WEIGHT if symbol == TARGET else 1.0, (
            state if symbol == LINK else "done"
        )
    elif symbol == ABUSE:
        yield (
            (symbol, TARGET_WEIGHT, "done")
            if state == "after person"
            else (symbol, 1.0, "after abuse")
        )
    else:
        near_target = (
            symbol == TARGET
            or state == "after person"
            and symbol in (LINK, NEGATION, INSULT)
        )
        yield symbol, 1.0, "after person" if near_target else "open"


def _negation_arcs(negated: bool, symbol: str) -> Iterator[Arc]:
    """Yield arcs that downweight abuse following a negation with no content word in between."""
    in_negation_scope = (
        symbol == NEGATION or negated and symbol in (LINK, INTENT, INSULT)
    )
    yield symbol, (
        NEGATED_WEIGHT if negated and symbol == ABUSE else 1.0
    ), in_negation_scope


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Yield arcs that downweight abuse after a reporting verb or inside quotation marks."""
    reported, quoted = state
    weight = REPORTED_WEIGHT if symbol == ABUSE and (reported or quoted) else 1.0
    yield symbol, weight, (reported or symbol == REPORT, quoted != (symbol == QUOTE))


def build_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    return [
        Transducer(ALPHABET, False, _insult_arcs),
        Transducer(
            ALPHABET, "open", _threat_arcs, is_final=lambda state: state == "done"
        ),
        Transducer(ALPHABET, "open", _target_arcs),
        Transducer(ALPHABET, False, _negation_arcs),
        Transducer(ALPHABET, (False, False), _reported_speech_arcs),
    ]


class ClauseScorer:
    """Scores clauses using the composed grammar and a lexicon of weighted ``insults``."""

    def __init__(self, insults: Mapping[str, float]):
        self._grammar = reduce(Transducer.compose, build_cascade())
        self._triggers = [
            (entry, INSULT, weight) for entry, weight in insults.items()
        ] + _THREAT_TRIGGERS
        self._matcher = WordMatcher([entry for entry, _, _ in self._triggers])

    def clauses(self, text: str) -> list[tuple[int, int, float]]:
        """Return ``(start, end, score)`` for every clause that the grammar accepts.

        Clauses without an insult or a violent verb are never accepted, so they are skipped.
        """
        lowered, triggers = lower_case(text), {}
        for start, entry_index in self._matcher.find(lowered):
            _, symbol, weight = self._triggers[entry_index]
            if start not in triggers or weight > triggers[start][1]:
                triggers[start] = symbol, weight
        pending_offsets = sorted(triggers, reverse=True)
        scored_clauses = []
        for clause in _CLAUSE.finditer(lowered):
            while pending_offsets and pending_offsets[-1] < clause.start():
                pending_offsets.pop()
            if not pending_offsets:
                break
            if pending_offsets[-1] < clause.end():
                words = _TOKEN.finditer(lowered, *clause.span())
                tokens = (
                    triggers.get(word.start())
                    or (_WORD_TO_SYMBOL.get(word[0], WORD), 1.0)
                    for word in words
                )
                if score := self._grammar.total_weight(tokens):
                    scored_clauses.append((*clause.span(), score))
        return scored_clauses
