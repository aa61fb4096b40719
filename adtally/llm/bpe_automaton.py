"""Byte-pair encoding as a deterministic finite automaton (DFA) whose transitions are labelled with tokens.

The automaton accepts exactly the token sequences that BPE can produce, so a word's encoding is the unique accepted
path whose labels concatenate to it (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024;
Cognetta and Okazaki, "Tokenization as finite-state transduction", 2024).

Construction starts from one state with a self-loop for every base symbol. Each merge `left right -> merged` then
makes two changes:

* wherever a path reads `left right`, a new transition on `merged` leads to the same state;
* `left` now leads to a copy of its previous target state with no transition on `right`.

Two properties keep the transition table small. All transitions with the same label lead to the same state. A merged
token also has a transition exactly where its left token had one at merge time, so numbering labels in preorder over
the merge tree (where a token's parent is its left token) lets each merge remove a single interval of labels.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

_NONE = -1
_START_STATE = array("I")


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


class TokenAutomaton:
    """A BPE DFA. Each state is stored as the sorted bounds of the label intervals it has no transitions for."""

    def __init__(self, vocab_size: int, merges: Sequence[Merge]):
        """Build the automaton. Token ids start at 0, and tokens not produced by a merge are the base symbols."""
        expansions = _expand_tokens(vocab_size, merges)
        self._label, subtree_sizes = _assign_preorder_labels(vocab_size, merges)
        self._target = [_START_STATE] * vocab_size
        # A token's label is immediately followed by the labels of its descendants from merges not yet applied.
        pending_ends = [label + size for label, size in zip(self._label, subtree_sizes)]
        for left, right, merged in merges:
            if (
                left in expansions
                and right in expansions
                and self._has_arc(self._target[left], right)
            ):
                self._target[merged] = self._target[right]
                self._target[left] = _remove_transitions(
                    self._target[left], self._label[right], pending_ends[right]
                )
            else:
                del expansions[merged]
            pending_ends[left] -= subtree_sizes[merged]
        self._index_spellings(expansions)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether `tokens` is exactly the BPE encoding of the symbols it expands to."""
        states = [_START_STATE, *(self._target[token] for token in tokens)]
        return all(
            self._length[token] and self._has_arc(state, token)
            for state, token in zip(states, tokens)
        )

    def encode(self, symbols: Sequence[int]) -> list[int]:
        """Return the token ids on the accepted path for the given base symbols.

        Transitions are tried longest match first, backtracking at dead ends. Each prefix of a word has only one
        accepted path, so no position is reached twice and the running time is linear in the word's length.
        """
        labels = self._label
        lengths = self._length
        prefix_tokens = self._shorter
        path, position, state = [], 0, _START_STATE
        while position < len(symbols):
            token = self._longest_label(symbols, position)
            while token == _NONE or bisect_right(state, labels[token]) & 1:
                if token == _NONE:
                    token = path.pop()
                    position = position - lengths[token]
                    state = self._target[path[-1]] if path else _START_STATE
                token = prefix_tokens[token]
            path.append(token)
            position = position + lengths[token]
            state = self._target[token]
        return path

    def _has_arc(self, state: array, token: int) -> bool:
        return bisect_right(state, self._label[token]) % 2 == 0

    def _index_spellings(self, expansions: dict[int, tuple[int, ...]]) -> None:
        """Build a trie of token expansions and record, for each token, the longest token that is a proper prefix.

        Each node maps the next symbol to a child node, and `_NONE` to the longest token matched on the path to it.
        """
        self._trie: dict = {_NONE: _NONE}
        self._depth = max(map(len, expansions.values()))
        self._length, self._shorter = [0] * len(self._label), [_NONE] * len(self._label)
        for token, expansion in sorted(
            expansions.items(), key=lambda item: len(item[1])
        ):
            node = self._trie
            for symbol in expansion:
                node = node.setdefault(symbol, {_NONE: node[_NONE]})
            self._length[token], self._shorter[token], node[_NONE] = (
                len(expansion),
                node[_NONE],
                token,
            )

    def _longest_label(self, symbols: Sequence[int], start: int) -> int:
        node = self._trie
        for symbol in symbols[start : start + self._depth]:
            if symbol not in node:
                break
            node = node[symbol]
        return node[_NONE]


def _expand_tokens(
    vocab_size: int, merges: Sequence[Merge]
) -> dict[int, tuple[int, ...]]:
    merged_tokens = {merge.merged for merge in merges}
    expansions = {
        token: (token,) for token in range(vocab_size) if token not in merged_tokens
    }
    for left, right, merged in merges:
        if merged in expansions or left not in expansions or right not in expansions:
            raise ValueError("every merge must make a new token from two earlier ones")
        expansions[merged] = expansions[left] + expansions[right]
    return expansions


def _assign_preorder_labels(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Number the merge tree in preorder, visiting later merges first. Return each token's label and subtree size."""
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    merged_tokens = {merge.merged for merge in merges}
    labels = [0] * vocab_size
    range_ends = [0] * vocab_size
    next_label = 0
    for token in range(vocab_size):
        if token not in merged_tokens:
            labels[token] = next_label
            range_ends[token] = next_label = next_label + subtree_sizes[token]
    for left, _, merged in merges:
        range_ends[merged] = range_ends[left]
        labels[merged] = range_ends[left] = range_ends[left] - subtree_sizes[merged]
    return labels, subtree_sizes


def _remove_transitions(state: array, start: int, stop: int) -> array:
    """Return a copy of the state without the transitions whose labels are in `[start, stop)`."""
    start_index = bisect_left(state, start)
    stop_index = bisect_right(state, stop)
    bounds = [
        bound
        for bound, index in ((start, start_index), (stop, stop_index))
        if index % 2 == 0
    ]
    return state[:start_index] + array("I", bounds) + state[stop_index:]
