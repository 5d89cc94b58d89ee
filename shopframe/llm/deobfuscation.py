"""Noisy-channel restoration of disguised words.

A disguised word is taken for a plain one that went through a channel which
swaps letters for look-alikes, repeats them and puts separators between them.
Every character of the disguised word has a few possible origins, which form a
lattice. The Viterbi algorithm finds the path that is likeliest under a
character model and the channel's penalties. Where single letters are spelled
with separators between them, nothing shows where a word ends; there the path
also places the word ends.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from math import log

#: Letters that digits and signs stand for in leetspeak.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
#: Log probabilities of the channel's changes.
SWAPPED, REPEATED, SEPARATED = -1.0, -0.5, -0.2
#: Log probability that a word ends at a separator between single letters.
WORD_ENDS = -2.0
_SEPARATORS = frozenset(" .-_*~'/\\,")
_EDGES = "\"'.,;:?#%&*$!|()[]{}<>«»¿¡…-_=~/\\"
_SIGNS = re.escape("".join(LOOK_ALIKES))
#: A look-alike or separator between letters, or a letter three times in a row.
_DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS} .\-_*]+[^\W\d_]|^[{_SIGNS}][^\W\d_]{{2}}|[^\W\d_]{{2}}[{_SIGNS}]$|([^\W\d_])\1\1")
#: At least four single characters with separators between them.
_SPACED = re.compile(rf"(?<!\S)(?:[^\W_{_SIGNS}]|[{_SIGNS}])(?:[ .\-_*][^\W_]|[ .\-_*][{_SIGNS}]){{3,}}(?!\S)")
#: More than three times the same character says no more than three times.
_STRETCHED = re.compile(r"(.)\1{3,}")


class CharacterModel:
    """What follows each beginning of a plain word, with shorter contexts mixed in for unseen ones."""

    def __init__(self, words: Iterable[tuple[str, int]]):
        self.follow: dict[str, Counter] = defaultdict(Counter)
        words = list(words)
        alone = [(letter, 1) for letter in {letter for word, _ in words for letter in word}]  # any letter may be a word
        for word, times in words + alone:
            text = f"  {word} "
            for i in range(2, len(text)):
                for context in {text[:i], text[i - 2:i], text[i - 1], ""}:
                    self.follow[context][text[i]] += times
        self.total = {context: counts.total() for context, counts in self.follow.items()}
        self.known: dict[str, float] = {}

    def log_p(self, before: str, char: str) -> float:
        """Log probability of ``char`` after ``before``, as given by ``after``."""
        key = before + char
        if key not in self.known:
            p = 1e-4
            for context in ("", before[-1], before[-2:], before)[:min(len(before), 3) + 1]:
                if context in self.total:
                    p = (self.follow[context][char] + 2 * p) / (self.total[context] + 2)
            self.known[key] = log(p)
        return self.known[key]

    def after(self, before: str, letter: str) -> str:
        """What counts for the next letter: two spaces and the whole word so far if words begin like it, or two letters."""
        longer = before + letter
        return longer if longer in self.follow else longer[-2:]


def restore(word: str, model: CharacterModel, several: bool = False) -> str:
    """The likeliest plain word behind a disguised one, or ``several`` with spaces between them; all in lower case."""
    # (what counts for the next letter, last sign read) -> score and the letters so far, the last one outermost
    paths: dict[tuple[str, str], tuple[float, tuple]] = {("  ", ""): (0.0, ())}
    for char in word:
        steps: dict[tuple[str, str], tuple[float, tuple]] = {}

        def offer(state: tuple[str, str], score: float, letters: tuple) -> None:
            if state not in steps or steps[state][0] < score:
                steps[state] = score, letters

        for (before, last), (score, letters) in paths.items():
            if char == last:
                offer((before, last), score + REPEATED, letters)
            if char in _SEPARATORS:
                offer((before, ""), score + SEPARATED, letters)
                if several:
                    offer(("  ", ""), score + WORD_ENDS + model.log_p(before, " "), (letters, " "))
                continue
            origins = [(char, 0.0)] if char.isalpha() else [(char, SWAPPED)] if char not in LOOK_ALIKES else []
            for letter, cost in origins + [(letter, SWAPPED) for letter in LOOK_ALIKES.get(char, "")]:
                offer((model.after(before, letter), char), score + cost + model.log_p(before, letter), (letters, letter))
        paths = steps
    letters = max(((score + model.log_p(before, " "), letters) for (before, _), (score, letters) in paths.items()),
                  key=lambda path: path[0])[1]
    text = []
    while letters:
        letters, letter = letters
        text.append(letter)
    return "".join(reversed(text))


def plain_word(token: str, model: CharacterModel | None) -> str:
    """A lower-case token without signs at its ends, restored if it looks disguised.

    A token from ``spaced_words`` may give several words with spaces between them.
    """
    word = token.strip(_EDGES)
    if model is None or len(word) < 4:
        return word
    if word.isalpha() and not _DISGUISED.search(word):
        return word
    whole = token.strip("\"'.,;:?#%&*()[]{}<>«»")
    if not _DISGUISED.search(whole):
        return word
    return restore(_STRETCHED.sub(r"\1\1\1", whole), model, several=_SPACED.fullmatch(whole) is not None)


def spaced_words(text: str) -> list[str]:
    """Stretches of a lower-case text in which words are spelled with separators between their letters."""
    return _SPACED.findall(text)
