"""A generalised suffix automaton over the words of benchmark items (Blumer et al. 1987).

It accepts every word n-gram of every item and has fewer than two states per word. Each state
represents the n-grams with the same end positions; its suffix link points to the state of their
next shorter suffix.
"""

from __future__ import annotations

from collections.abc import Collection, Hashable, Iterable, Iterator, Sequence

from orelake.llm.spans import Span

Item = tuple[Hashable, Sequence[Hashable]]

_ROOT = 0


class ItemAutomaton:
    """Matches item windows against a stream of words, in time linear in the stream length.

    A window is `window` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[Item], window: int):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [_ROOT]
        self._longest = [0]
        self._window = window
        vocabulary = {}
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, vocabulary.setdefault(word, word))
        self._mark_windows(items)

    def longest_matches(
        self, words: Iterable[Hashable], min_length: int = 0
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (exclusive end, length, state) for the longest match ending at each word.

        Matches shorter than `min_length` words are skipped.
        """
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        state, length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            if state := transitions[state].get(word, _ROOT):
                length += 1
            if length >= min_length:
                yield end, length, state

    def hits(self, words: Iterable[Hashable]) -> tuple[list[Span], set[Hashable]]:
        """Return the sorted, disjoint word spans covered by matched windows, and their item ids."""
        spans, visited = [], set()
        for end, length, state in self.longest_matches(words, self._shortest_window):
            window_state = self._nearest_window[state]
            if window_state and self._window_length(window_state) > length:
                window_state = self._nearest_window[self._links[window_state]]
            if window_state:
                start = end - self._window_length(window_state)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
            while window_state and window_state not in visited:
                visited.add(window_state)
                window_state = self._nearest_window[self._links[window_state]]
        return spans, set().union(
            *(self._owners[window_state] for window_state in visited)
        )

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self._moves[last_state]:
            return self._split(last_state, word)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if self._moves[state][word] != new_state:
            self._links[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: Hashable) -> int:
        """Return the state whose longest n-gram is `state`'s plus `word`, cloning if needed."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _window_length(self, state: int) -> int:
        """Return the length of the state's window in words.

        A short item is the longest n-gram of its state, since nothing precedes its first word.
        """
        return min(self._longest[state], self._window)

    def _mark_windows(self, items: Sequence[Item]) -> None:
        """Record each window state's item ids and each state's nearest window by suffix link."""
        links = self._links
        max_lengths = self._longest
        window = self._window
        states_by_length = sorted(range(1, len(links)), key=max_lengths.__getitem__)
        truncated_states = list(range(len(links)))
        for state in states_by_length:
            if max_lengths[links[state]] >= window:
                truncated_states[state] = truncated_states[links[state]]

        # Most windows belong to one item, so share its tuple and allocate a set on a second match.
        self._owners: list[Collection[Hashable]] = [()] * len(links)
        for item_id, words in items:
            singleton = (item_id,)
            for _, _, state in self.longest_matches(words, min(window, len(words))):
                item_ids = self._owners[window_state := truncated_states[state]]
                if isinstance(item_ids, set):
                    item_ids.add(item_id)
                else:
                    self._owners[window_state] = (
                        {*item_ids, item_id} if item_ids else singleton
                    )
        self._shortest_window = min(
            [window, *(len(words) for _, words in items if words)]
        )

        self._nearest_window = [_ROOT] * len(links)
        for state in states_by_length:
            is_window = bool(self._owners[state])
            self._nearest_window[state] = (
                state if is_window else self._nearest_window[links[state]]
            )
