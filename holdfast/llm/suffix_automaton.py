"""Task-local generalised suffix automaton over test items (Blumer et al. 1987).

It accepts exactly the contiguous word sequences that occur in an item, with at most two states per
item word. Input is scanned in one pass. On a mismatch, suffix links drop words from the start of
the match, so the longest match ending at each word is always known.

A window is an item n-gram of the minimum length that counts as leakage. Each state stores the
longest window that is a suffix of one of its sequences, and each window links to the next shorter
window that is its suffix.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import expand_counts, counts_to_offsets

UNKNOWN = 0
# Id of the empty window, used as the sentinel for no match.
NO_WINDOW = 0


class SuffixAutomaton(NamedTuple):
    """Suffix automaton stored in flat arrays, about 60 bytes per item word. State 0 is initial.

    Attributes:
        vocabulary: Mapping from item word to word id, starting at 1.
        shortest: Per word id, the minimum window size among items containing the word.
        bounds: Per state, the offset of its transitions in `labels` and `targets`, sorted by label.
        lengths: Per state, the length in words of its longest sequence.
        windows: Per state, the longest window that is a suffix of one of its sequences.
        owner_bounds: Per window, the offset in `owners` of the items containing it.
    """

    vocabulary: dict[bytes, int]
    shortest: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    window_lengths: np.ndarray
    shorter_windows: np.ndarray
    owner_bounds: np.ndarray
    owners: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(
        cls,
        items: Iterable[tuple[str, Sequence[bytes]]],
        window_size_fn: Callable[[int], int],
    ) -> "SuffixAutomaton":
        """Build from (id, words) pairs. `window_size_fn` maps a word count to a window size."""
        vocabulary = {}
        builder = _AutomatonBuilder()
        ids = []
        encoded_items = []
        for item_id, words in items:
            if words:
                ids.append(item_id)
                encoded_items.append(
                    [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
                )
                builder.add(encoded_items[-1])

        min_window_sizes = np.full(
            len(vocabulary) + 1, np.iinfo(np.int32).max, np.int32
        )
        window_items = defaultdict(list, {(0, 0): []})
        for item, words in enumerate(encoded_items):
            window_size = window_size_fn(len(words))
            min_window_sizes[words] = np.minimum(min_window_sizes[words], window_size)
            for state in set(builder.window_states(words, window_size)):
                window_items[window_size, state].append(item)

        # Assign window ids by ascending length, so a window's suffixes have lower ids.
        window_keys = sorted(window_items)
        window_sizes, window_states = np.array(window_keys, np.int32).T.copy()
        links = _to_int32_array(builder.links)
        lengths = _to_int32_array(builder.lengths)
        windows, shorter_windows = _window_chains(links, window_states)
        return cls(
            vocabulary,
            min_window_sizes,
            _to_int32_array(
                counts_to_offsets(_to_int32_array(map(len, builder.moves)))
            ),
            _to_int32_array(word for edges in builder.moves for word in sorted(edges)),
            _to_int32_array(
                edges[word] for edges in builder.moves for word in sorted(edges)
            ),
            links,
            lengths,
            windows,
            window_sizes,
            shorter_windows,
            _to_int32_array(
                counts_to_offsets(
                    _to_int32_array(len(window_items[key]) for key in window_keys)
                )
            ),
            _to_int32_array(
                chain.from_iterable(window_items[key] for key in window_keys)
            ),
            ids,
        )

    def numbered(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(
            map(self.vocabulary.get, words, repeat(UNKNOWN)), np.int32, len(words)
        )

    def stream(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and the length of the longest match ending at each position."""
        bounds, labels, targets, links, lengths = (
            memoryview(array)
            for array in (
                self.bounds,
                self.labels,
                self.targets,
                self.links,
                self.lengths,
            )
        )
        states, match_lengths = np.zeros((2, len(word_ids)), np.int32)
        state_at = memoryview(states)
        length_at = memoryview(match_lengths)
        state = 0
        length = 0
        for position, word_id in enumerate(memoryview(word_ids)):
            if word_id == UNKNOWN:
                state = length = 0
                continue
            # This terminates because the initial state has a transition for every known word.
            while True:
                end = bounds[state + 1]
                edge = bisect_left(labels, word_id, bounds[state], end)
                if edge < end and labels[edge] == word_id:
                    break
                state = links[state]
                length = lengths[state]
            state_at[position] = state = targets[edge]
            length_at[position] = length = length + 1
        return states, match_lengths

    def find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `word_ids` where a window ends, and the longest window at each.

        An out-of-vocabulary word ends any match, so segments between such words are skipped if they
        are shorter than the window size of every item containing one of their words.
        """
        segment_starts = np.flatnonzero(np.append(True, word_ids[1:] == UNKNOWN))
        segment_sizes = np.diff(segment_starts, append=len(word_ids))
        n_known = segment_sizes - (word_ids[segment_starts] == UNKNOWN)
        long_enough = n_known >= np.minimum.reduceat(
            self.shortest[word_ids], segment_starts
        )
        positions = np.flatnonzero(long_enough.repeat(segment_sizes))

        states, match_lengths = self.stream(word_ids[positions])
        windows = self.windows[states]
        while (too_long := self.window_lengths[windows] > match_lengths).any():
            windows[too_long] = self.shorter_windows[windows[too_long]]
        return positions[windows != NO_WINDOW], windows[windows != NO_WINDOW]

    def items_with(self, windows: np.ndarray) -> set[str]:
        """Return the ids of items containing any of these windows or their suffix windows."""
        items = set()
        while len(windows := np.unique(windows[windows != NO_WINDOW])):
            starts = self.owner_bounds[windows]
            window, offset = expand_counts(self.owner_bounds[windows + 1] - starts)
            items.update(self.owners[starts[window] + offset].tolist())
            windows = self.shorter_windows[windows]
        return {self.item_ids[item] for item in items}


class _AutomatonBuilder:
    """Builds the suffix automaton incrementally, one word at a time."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def add(self, word_ids: Iterable[int]) -> None:
        last = 0
        for word_id in word_ids:
            if word_id in self.moves[last]:
                last = self._exact_target(last, word_id)
                continue
            new_state = self._new_state(self.lengths[last] + 1, {}, 0)
            state = last
            while state >= 0 and word_id not in self.moves[state]:
                self.moves[state][word_id] = new_state
                state = self.links[state]
            if state >= 0:
                self.links[new_state] = self._exact_target(state, word_id)
            last = new_state

    def window_states(self, word_ids: Sequence[int], window_size: int) -> Iterator[int]:
        """Yield the state for each sliding window over a previously added item."""
        state = 0
        for count, word_id in enumerate(word_ids, 1):
            state = self.moves[state][word_id]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if count >= window_size:
                yield state

    def _exact_target(self, state: int, word_id: int) -> int:
        """Return the state whose longest sequence is `state`'s plus `word_id`; clone if needed."""
        target = self.moves[state][word_id]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(length, dict(self.moves[target]), self.links[target])
        self.links[target] = clone
        while state >= 0 and self.moves[state][word_id] == target:
            self.moves[state][word_id] = clone
            state = self.links[state]
        return clone

    def _new_state(self, length: int, edges: dict[int, int], suffix_link: int) -> int:
        self.moves.append(edges)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1


def _window_chains(
    links: np.ndarray, window_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's longest window and each window's next shorter suffix window."""
    state_windows = np.zeros(len(links), np.int32)
    shorter = np.zeros(len(window_states), np.int32)
    for window, state in enumerate(window_states.tolist()):
        shorter[window], state_windows[state] = state_windows[state], window
    ancestors = np.where(
        state_windows != NO_WINDOW, np.arange(len(links)), links.clip(0)
    )
    while (ancestors[ancestors] != ancestors).any():
        ancestors = ancestors[ancestors]
    longest = state_windows[ancestors]
    return longest, np.where(
        shorter != NO_WINDOW, shorter, longest[links[window_states].clip(0)]
    )


def _to_int32_array(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(values, np.int32)
