"""Looks up words in a lexicon, allowing for spelling mistakes."""

from __future__ import annotations

#: Mistakes allowed in a term by its length: none below the first one, one more from each on.
MISTAKES_FROM = (5, 9)


def allowed_mistakes(term: str) -> int:
    """Letters of a word that may be changed, missing or too many; none for a stem, written with a ``*`` at its end."""
    return 0 if term.endswith("*") else sum(len(term) >= n for n in MISTAKES_FROM)


class TermAutomaton:
    """The Levenshtein automata of all terms at once, run along the trie of the terms.

    A state has the trie's nodes that the letters so far may have led to, each with
    the fewest mistakes it takes.  States and the moves between them are made when a
    word first needs them; nearly every other word soon runs into the empty state.
    """

    def __init__(self, terms: list[str]) -> None:
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: dict[int, int] = {}
        self.mistakes = [0]
        for number, term in enumerate(terms):
            node = 0
            self.mistakes[0] = max(self.mistakes[0], allowed_mistakes(term))
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.mistakes.append(0)
                node = self.children[node][letter]
                self.mistakes[node] = max(self.mistakes[node], allowed_mistakes(term))
            (self.stems if term.endswith("*") else self.ends)[node] = number
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.dead = self._state({})
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of the state with these nodes, and those that missing letters lead to."""
        waiting = list(reached.items())
        while waiting:
            node, mistakes = waiting.pop()
            for child in self.children[node].values() if node >= 0 else ():
                if mistakes < self.mistakes[child] and mistakes + 1 < reached.get(child, 9):
                    reached[child] = mistakes + 1
                    waiting.append((child, mistakes + 1))
        key = frozenset(reached.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(reached)
            self.moves.append({})
            terms = [(n, self.ends[node]) for node, n in reached.items()
                     if node in self.ends and n <= allowed_mistakes(self.terms[self.ends[node]])]
            terms += [(0, -1 - node) for node in reached if node < 0]
            self.found.append(min(terms, key=lambda t: (t[0], -len(self.terms[t[1]]), t[1])) if terms else None)
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, mistakes: int) -> None:
            if mistakes <= (self.mistakes[node] if node >= 0 else 0):
                reached[node] = min(mistakes, reached.get(node, 9))

        for node, mistakes in self.states[state].items():
            if node < 0:  # a stem was found, whatever follows it
                reach(node, 0)
                continue
            reach(node, mistakes + 1)
            for its_letter, child in self.children[node].items():
                reach(child, mistakes + (its_letter != letter))
                if its_letter == letter and mistakes == 0 and child in self.stems:
                    reach(-1 - self.stems[child], 0)
        self.moves[state][letter] = after = self._state(reached)
        return after

    def find(self, word: str) -> tuple[int, int] | None:
        """Mistakes and number of the term that the word is most likely meant to be; the longest one in a tie."""
        state = self.start
        for letter in word:
            after = self.moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if state == self.dead:
                return None
        return self.found[state]
