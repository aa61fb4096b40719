"""Fuzzy matching of words against a lexicon, using a Levenshtein automaton intersected with a trie.

Each state of the product automaton is the set of trie nodes reachable from the input so far, with their minimum
edit distances. DFA states are built lazily, and transitions are vectorised across all words in a batch. Most words
reach the dead state within a few characters, regardless of lexicon size.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from adtally.llm.arrays import lengths_to_offsets

# A term ending in this wildcard is a stem: it matches any word with that exact prefix, with no edits allowed.
STEM_MARK = "*"
NO_MATCH = -1

_State = frozenset[tuple[int, int]]
_DEAD, _START = 0, 1
# Placeholder for any character outside the lexicon's alphabet.
_OTHER = 0
_CODE_POINTS = 0x110000
# Above this size, the state cache is reset before the next batch to bound worker memory.
_MAX_CACHED_STATES = 50_000


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms allow none, as almost any edit gives another word."""
    return 0 if term.endswith(STEM_MARK) or len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconMatcher:
    """Levenshtein automaton over a list of terms, each identified by its zero-based index."""

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[int, int]] = [{}]
        # For each node, the maximum edit distance allowed by any term in its subtree.
        self._budget = [0]
        # For each node, the (term index, maximum edit distance) of every term that ends there.
        self._endings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        # From the end of a stem, any character transitions to a tail node with a self-loop.
        self._tails: dict[int, int] = {}
        self._longest = max(
            (len(term) + max_edit_distance(term) for term in terms), default=0
        )
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._alphabet = np.array(
            sorted(
                {code_point for children in self._children for code_point in children}
            )
        )
        self._forget_states()

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (or `NO_MATCH`) and edit distance. Ties go to the earlier term."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = lengths_to_offsets(lengths)
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        # Past the longest term only stems can match, and further characters do not change the result.
        for position in range(self._longest + 1):
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
            symbols = code_points[starts[active] + position]
            transition_keys = states[active] * _CODE_POINTS + np.where(
                np.isin(symbols, self._alphabet), symbols, _OTHER
            )
            unique_keys = np.unique(transition_keys)
            states[active] = np.fromiter(
                map(self._follow, unique_keys.tolist()), np.int64
            )[np.searchsorted(unique_keys, transition_keys)]
        edits, term_ids = np.array(self._verdicts)[states].T
        return term_ids, edits

    def _forget_states(self) -> None:
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._verdicts: list[tuple[int, int]] = []
        self._transitions: dict[int, int] = {}
        self._number({})
        self._number({0: 0})

    def _insert(self, term_id: int, term: str) -> None:
        path = [0]
        for code_point in map(ord, term.removesuffix(STEM_MARK)):
            if code_point not in self._children[path[-1]]:
                self._children[path[-1]][code_point] = self._new_node()
            path.append(self._children[path[-1]][code_point])
        for node in path:
            self._budget[node] = max(self._budget[node], max_edit_distance(term))
        self._endings[path[-1]].append((term_id, max_edit_distance(term)))
        if term.endswith(STEM_MARK) and path[-1] not in self._tails:
            tail = self._new_node()
            self._tails[path[-1]] = self._tails[tail] = tail
            self._endings[tail].append((term_id, 0))

    def _new_node(self) -> int:
        self._children.append({})
        self._budget.append(0)
        return len(self._children) - 1

    def _follow(self, transition_key: int) -> int:
        if transition_key not in self._transitions:
            state_id, code_point = divmod(transition_key, _CODE_POINTS)
            distances: dict[int, int] = {}
            for node, edits in self._states[state_id]:
                self._offer(distances, node, edits + 1)
                if edits == 0 and node in self._tails:
                    distances[self._tails[node]] = 0
                for label, child in self._children[node].items():
                    self._offer(distances, child, edits + (label != code_point))
            self._transitions[transition_key] = self._number(distances)
        return self._transitions[transition_key]

    def _offer(self, distances: dict[int, int], node: int, edits: int) -> bool:
        improved = edits < distances.get(node, self._budget[node] + 1)
        if improved:
            distances[node] = edits
        return improved

    def _number(self, distances: dict[int, int]) -> int:
        """Return the state id for the epsilon closure of these nodes, reached by skipping characters of a term."""
        stack = list(distances)
        while stack:
            node = stack.pop()
            children = self._children[node].values()
            stack += [
                child
                for child in children
                if self._offer(distances, child, distances[node] + 1)
            ]
        state = frozenset(distances.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            matches = [
                (edits, term_id)
                for node, edits in state
                for term_id, max_edits in self._endings[node]
                if edits <= max_edits
            ]
            self._verdicts.append(min(matches, default=(0, NO_MATCH)))
        return self._numbers[state]
