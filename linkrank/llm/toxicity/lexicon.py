"""Word classes for the toxicity grammar, and a matcher that finds lexicon words and stems in text."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick

WORD, LINK, QUOTE = "word", "link", "quote"
INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"

# Common insults in English, German, French and Spanish. A trailing * matches any suffix.
STRONG_INSULTS = """
    asshole* bastard bastards bitch bitches cretin* dimwit* dumbass* idiot* imbecile* jackass* loser losers moron
    moronic morons scum scumbag* stupid
    arschloch* dummkopf* vollidiot* abruti* connard* crétin* imbécile* estúpid* gilipollas imbécil pendejo*
""".split()

# Insults that also have harmless meanings.
MILD_INSULTS = "clown clowns disgusting dumb fool fools freak garbage jerk pathetic trash ugly vermin worthless".split()

SEED_INSULTS = dict.fromkeys(STRONG_INSULTS, 1.0) | dict.fromkeys(MILD_INSULTS, 0.7)

# Verbs that indicate a threat when their object is a person.
VIOLENT_VERBS = "beat choke destroy hurt kill murder punch shoot stab strangle erschieße töte".split()

# Closed-class words that give insults and threats their context, in the same languages.
FUNCTION_WORDS = {
    TARGET: "you you're your yourself yourselves he he's she she's him her they they're them dich dir euch toi tu vous"
    " tú usted",
    INTENT: "will shall gonna going i'll we'll werde vais voy",
    NEGATION: "not no never nor neither hardly cannot ain't aren't can't didn't doesn't don't isn't wasn't weren't"
    " won't wouldn't nicht kein keine nie pas jamais nunca",
    REPORT: "said says called calls wrote writes claimed claims shouted told quoted reported accused sagte nannte"
    " schrieb dit écrit traité dijo llamó escribió",
    LINK: "a an the am is are was were be all of to so such just really very complete total utter bist ein eine es"
    " êtes un une eres una",
    QUOTE: '" “ ” „ « »',
}

_NON_WORD_CHAR = re.compile(r"[^\w ]")


def lower_case(text: str) -> str:
    """Lowercase ``text`` and normalize apostrophes, preserving code point offsets."""
    return text.replace("İ", "i").replace("’", "'").lower()


class WordMatcher:
    """Matches ``entries`` as whole words, or as word prefixes for entries ending in ``*``."""

    def __init__(self, entries: Sequence[str]):
        indices_by_pattern = defaultdict(list)
        for index, entry in enumerate(entries):
            indices_by_pattern[
                " " + (entry[:-1] if entry.endswith("*") else entry + " ")
            ].append(index)
        self._automaton = ahocorasick.Automaton()
        for pattern, indices in indices_by_pattern.items():
            self._automaton.add_word(pattern, (len(pattern) - 1, indices))
        self._automaton.make_automaton()

    def find(self, lowered: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and entry index of each match, in text order."""
        if len(self._automaton):
            for end, (length, indices) in self._automaton.iter(
                f" {_NON_WORD_CHAR.sub(' ', lowered)} "
            ):
                for index in indices:
                    yield end - length, index
