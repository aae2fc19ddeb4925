"""A lexicon that also finds misspelled terms.

The terms form a trie.  Walking it together with the Levenshtein automaton of
every term at once gives states that are sets of (trie node, edits so far).
Each state and each step is worked out once, when a word first needs it.  A
stem matches every word that begins with it.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Term:
    text: str
    stem: bool
    toxic: float  # share of toxic documents that have it
    clean: float  # how often a word of a clean document is it
    edits: int = 0  # most misspelled characters; a stem allows none


class FuzzyLexicon:
    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.most_edits = [0]  # of any term at or below the node
        self.ends: dict[int, list[int]] = {}
        for number, term in enumerate(terms):
            node = 0
            self.most_edits[0] = max(self.most_edits[0], term.edits)
            for char in term.text:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.most_edits.append(0)
                node = self.children[node][char]
                self.most_edits[node] = max(self.most_edits[node], term.edits)
            self.ends.setdefault(node, []).append(number)
        self.steps: dict[tuple, dict[str, tuple]] = {}
        self.start = tuple(sorted(self._closed({0: 0}).items())), None

    def _closed(self, reached: dict[int, int]) -> dict[int, int]:
        """Also the nodes reached by leaving out characters of a term."""
        waiting = list(reached)
        while waiting:
            node = waiting.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.most_edits[child] and edits < reached.get(child, edits + 1):
                    reached[child] = edits
                    waiting.append(child)
        return reached

    def _step(self, state: tuple, char: str) -> tuple:
        nodes, stem = state
        reached: dict[int, int] = {}
        for node, edits in nodes:
            ways = [(node, edits + 1)]
            ways += [(child, edits + (own != char)) for own, child in self.children[node].items()]
            for to, cost in ways:
                if cost <= self.most_edits[to] and cost < reached.get(to, cost + 1):
                    reached[to] = cost
        for node, edits in self._closed(reached).items():
            for number in self.ends.get(node, ()) if not edits else ():
                if self.terms[number].stem and stem is None:
                    stem = number
        return tuple(sorted(reached.items())), stem

    def matches(self, word: str) -> list[tuple[int, int]]:
        """The edits and number of every term that the word can be, or only of its stem if it has one."""
        state = self.start
        for char in word:
            known = self.steps.setdefault(state, {})
            if char not in known:
                known[char] = self._step(state, char)
            state = known[char]
            if not state[0]:
                break
        nodes, stem = state
        if stem is not None:
            return [(0, stem)]
        return [
            (edits, number)
            for node, edits in nodes
            for number in self.ends.get(node, ())
            if not self.terms[number].stem and edits <= self.terms[number].edits
        ]

    def find(self, word: str) -> tuple[int, int] | None:
        """The number of the closest term and its edits."""
        found = self.matches(word)
        return min(found)[::-1] if found else None
