"""A generalised suffix automaton that indexes all substrings of multiple token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton whose states each represent the substrings with the same set of end positions.

    State 0 is the empty string.
    ``ends[state]`` lists the end positions as (sequence index, exclusive end offset) pairs.
    ``wholes[state]`` lists the sequences that are a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self.wholes: list[list[int]] = [[] for _ in self._moves]
        for sequence_idx, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                self.ends[state].append((sequence_idx, end))
                if end == len(sequence):
                    self.wholes[state].append(sequence_idx)
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._lengths.__getitem__
        )
        for state in states_by_length:
            self.wholes[state] += self.wholes[self._links[state]]
        for state in reversed(states_by_length):
            self.ends[self._links[state]] += self.ends[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self._lengths[last] + 1, 0, {})
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Follow the ``token`` transition, cloning the target if it also holds longer substrings."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state >= 0 and self._moves[state][token] == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
