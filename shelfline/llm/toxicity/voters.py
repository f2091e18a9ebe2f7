"""Labeling functions: lexicons and regex patterns that either flag a text as toxic or abstain."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

# Common abusive English terms by category. A trailing asterisk marks a five-letter stem.
SEED_LEXICONS = {
    "dullness": "cretin dimwit dumb dumbass fool halfwit idiot* imbecile moron* stupid",
    "contempt": "creep jerk loser* lowlife pathetic scum scumbag worthless",
    "disgust": "disgusting filth* repulsive revolting vermin vile",
    "profanity": "asshole bastard bitch* bullshit dickhead fuck fucker fucking shit",
}

# Patterns for abuse that single-word lookups miss. Matched against lowercased text.
SEED_PATTERNS = {
    "name_calling": r"you(?: are|'re) (?:such )?(?:an? )?(?:disgrace|failure|joke|useless|waste)",
    "threat": r"(?:kill|hurt|destroy) you",
    "dismissal": r"shut up|go to hell|drop dead",
    "masked_profanity": r"\*(?<=[a-z]\*)\**(?:c?k|t|t?ch|hole)\b",
}

# Once a toxic text is covered by this many cues, it no longer counts as support for further ones.
CUES_PER_TEXT = 4

_STEM_LENGTH = 5
_WORD_PATTERN = re.compile(r"\w+")


def extract_terms(text: str) -> set[str]:
    """Return the distinct lowercased words of a text and their stems."""
    words = set(_WORD_PATTERN.findall(text.lower()))
    return words.union(
        [word[:_STEM_LENGTH] + "*" for word in words if len(word) >= _STEM_LENGTH]
    )


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons and regular expressions, each acting as one labeling function."""

    lexicons: dict[str, frozenset[str]]
    patterns: dict[str, re.Pattern]

    @classmethod
    def seeds(cls) -> LabelingFunctions:
        """Return the built-in labeling functions, which need no labeled data."""
        return cls(
            {name: frozenset(terms.split()) for name, terms in SEED_LEXICONS.items()},
            {name: re.compile(pattern) for name, pattern in SEED_PATTERNS.items()},
        )

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bitmask order."""
        return [*self.lexicons, *self.patterns]

    def with_cues(self, cues: Sequence[str], num_lexicons: int) -> LabelingFunctions:
        """Return a copy with ``cues`` split round-robin into up to ``num_lexicons`` new lexicons."""
        cue_lexicons = {
            f"cues_{n}": frozenset(cues[n::num_lexicons])
            for n in range(min(num_lexicons, len(cues)))
        }
        return LabelingFunctions(self.lexicons | cue_lexicons, self.patterns)

    def votes(self, text: str, terms: set[str]) -> int:
        """Return a bitmask of the labeling functions that flag ``text``, given its ``terms``."""
        lowered = text.lower()
        flags = [not terms.isdisjoint(lexicon) for lexicon in self.lexicons.values()]
        flags += [
            pattern.search(lowered) is not None for pattern in self.patterns.values()
        ]
        return sum(flag << bit for bit, flag in enumerate(flags))


def select_cues(
    candidates: Sequence[str], toxic_texts: Sequence[Sequence[int]], min_support: int
) -> list[str]:
    """Greedily select candidates that occur in at least ``min_support`` under-covered toxic texts.

    Candidates are ordered strongest first, and each text is a list of candidate indices. A rare
    word that occurs in toxic texts by chance, or through near-duplicates, is skipped because
    stronger cues already cover those texts.
    """
    texts_by_candidate = defaultdict(list)
    for text_id, candidate_ids in enumerate(toxic_texts):
        for candidate in candidate_ids:
            texts_by_candidate[candidate].append(text_id)
    cues, coverage = [], Counter()
    for index, candidate in enumerate(candidates):
        if (
            sum(
                coverage[text_id] < CUES_PER_TEXT
                for text_id in texts_by_candidate[index]
            )
            >= min_support
        ):
            cues.append(candidate)
            coverage.update(texts_by_candidate[index])
    return cues
