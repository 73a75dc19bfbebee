"""Re-Pair compression: encode a sequence of ids as a grammar in which each rule expands to a pair of symbols."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A rule takes about three symbols to store and saves one per use.
MIN_PAIR_FREQUENCY = 4

# This limit lets two symbols and a position pack into one 64-bit integer, so pairs can be counted with a plain sort.
MAX_LENGTH = 2**20

_FIELD_BITS = 21
_FIELD_MASK = 2**_FIELD_BITS - 1
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `len(alphabet)` are terminals; the rest expand to `left` and `right`."""

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress up to `MAX_LENGTH` ids, replacing pairs until none occurs `MIN_PAIR_FREQUENCY` times.

        Each pass replaces all frequent pairs with new symbols, preferring the more frequent pair where two overlap.
        Symbols are stored in a linked list, so the next pass only recounts positions whose pair was frequent or is new.
        """
        if (n := len(ids)) > MAX_LENGTH:
            raise ValueError(f"One grammar holds at most {MAX_LENGTH} ids")
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        symbols = (np.cumsum(is_used) - 1)[ids]
        next_pos = np.arange(1, n + 2)
        prev_pos = np.arange(-1, n)
        is_active = np.ones(n, bool)
        lengths = np.ones(len(alphabet), np.int64)
        rules = [np.empty(0, np.int64)]
        positions = np.arange(n - 1)
        pairs = symbols[:-1] << _FIELD_BITS | symbols[1:]
        while len(positions):
            positions, pairs, frequent_pairs = _find_frequent_pairs(positions, pairs)
            selected = _select_replacements(positions, next_pos[positions], pairs)
            left_pos = positions[selected]
            pairs = pairs[selected]
            is_rule = (
                np.bincount(pairs, minlength=len(frequent_pairs)) >= MIN_PAIR_FREQUENCY
            )
            if not is_rule.any():
                break
            replaced = np.flatnonzero(is_rule.take(pairs))
            left_pos = left_pos[replaced]
            right_pos = next_pos[left_pos]
            symbols[left_pos] = (len(lengths) + np.cumsum(is_rule) - 1)[pairs[replaced]]
            rules.append(frequent_pairs[is_rule])
            lengths = np.concatenate(
                [
                    lengths,
                    lengths[rules[-1] >> _FIELD_BITS]
                    + lengths[rules[-1] & _FIELD_MASK],
                ]
            )
            is_active[right_pos] = False
            next_pos[left_pos] = successors = next_pos[right_pos]
            prev_pos[successors] = left_pos
            needs_recount = np.zeros(n + 1, bool)
            needs_recount[positions] = needs_recount[prev_pos[left_pos]] = True
            needs_recount[prev_pos[n]] = False
            positions = np.flatnonzero(needs_recount[:n] & is_active)
            pairs = symbols[positions] << _FIELD_BITS | symbols[next_pos[positions]]
        left, right = divmod(np.concatenate(rules), 2**_FIELD_BITS)
        return cls(
            alphabet, left, right, lengths[len(alphabet) :], symbols.compress(is_active)
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions [`start`, `stop`), expanding only the symbols that overlap that range."""
        span = slice(
            np.searchsorted(self._ends, start, side="right"),
            np.searchsorted(self._ends, stop) + 1,
        )
        symbols = self.sequence[span]
        offsets = self._ends[span] - self._lengths[symbols] - start
        ids = np.empty(stop - start, np.int32)
        while len(symbols):
            if offsets.min() < 0 or offsets.max() >= len(ids):
                in_range = (offsets < len(ids)) & (offsets + self._lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= len(self.alphabet)
            terminal_idx = np.flatnonzero(~is_rule)
            nonterminal_idx = np.flatnonzero(is_rule)
            ids[offsets[terminal_idx]] = self.alphabet[symbols[terminal_idx]]
            rules = symbols[nonterminal_idx] - len(self.alphabet)
            offsets = offsets[nonterminal_idx]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            offsets = np.concatenate(
                [offsets, offsets + self._lengths[symbols[: len(rules)]]]
            )
        return ids

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )

    @cached_property
    def _ends(self) -> np.ndarray:
        return np.cumsum(self._lengths[self.sequence])


def _find_frequent_pairs(
    positions: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the pairs that occur at least `MIN_PAIR_FREQUENCY` times.

    Return their positions, the pair id at each position, and the distinct pairs indexed by that id.
    """
    packed = pairs << _FIELD_BITS | np.arange(len(pairs))
    packed.sort()
    pairs = packed >> _FIELD_BITS
    # After sorting, a pair is frequent if it lies in a window of equal values, so rare pairs need no counting.
    is_window_start = pairs[MIN_PAIR_FREQUENCY - 1 :] == pairs[: 1 - MIN_PAIR_FREQUENCY]
    is_frequent = np.zeros(len(pairs), bool)
    for shift in range(MIN_PAIR_FREQUENCY):
        is_frequent[shift : shift + len(is_window_start)] |= is_window_start
    packed = packed.compress(is_frequent)
    pairs = packed >> _FIELD_BITS
    is_first = np.ones(len(pairs), bool)
    is_first[1:] = pairs[1:] != pairs[:-1]
    pair_ids = np.zeros(len(positions), np.int32)
    pair_ids[packed & _FIELD_MASK] = np.cumsum(is_first, dtype=np.int32)
    frequent_idx = np.flatnonzero(pair_ids > 0)
    return (
        positions[frequent_idx],
        pair_ids[frequent_idx] - np.intp(1),
        pairs.compress(is_first),
    )


def _select_replacements(
    positions: np.ndarray, next_positions: np.ndarray, pair_ids: np.ndarray
) -> np.ndarray:
    """Return the indexes of the non-overlapping pair occurrences to replace."""
    # In a run of one repeated symbol, only every other occurrence can be replaced, so only those are counted.
    overlaps = positions[1:] == next_positions[:-1]
    repeats = np.flatnonzero((pair_ids[1:] == pair_ids[:-1]) & overlaps) + 1
    first_repeats = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    skipped = repeats[(repeats - first_repeats) % 2 == 0]
    counts = np.bincount(pair_ids)
    counts -= np.bincount(pair_ids[skipped], minlength=len(counts))

    # Breaking ties by hash keeps chains of increasing priority short, so overlaps resolve in a few iterations.
    priorities = (
        counts << 32 | np.arange(len(counts), dtype=np.uint32) * _HASH_MULTIPLIER
    )[pair_ids]
    increases = priorities[1:] > priorities[:-1]
    is_selected = np.zeros(len(pair_ids), bool)
    is_pending = np.ones(len(pair_ids), bool)
    is_pending[skipped] = False
    while is_pending.any():
        overlaps &= is_pending[1:] & is_pending[:-1]
        accepted = is_pending & ~(
            np.append(overlaps & increases, False)
            | np.append(False, overlaps & ~increases)
        )
        rejected = np.append(overlaps & accepted[1:], False) | np.append(
            False, overlaps & accepted[:-1]
        )
        is_selected |= accepted
        is_pending &= ~(accepted | rejected)
    return np.flatnonzero(is_selected)
