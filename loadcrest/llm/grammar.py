"""Re-Pair grammar compression for id sequences. Each rule replaces a frequent pair of previously defined symbols."""

from typing import NamedTuple

import numpy as np

from loadcrest.llm.arrays import lengths_to_offsets

# Storing a rule costs as much as four symbols, so it must be used more than four times to save space.
_MIN_PAIR_COUNT = 6
# Each pass replaces all pairs whose count is within this factor of the most frequent remaining pair.
_FREQUENCY_STEP = 16
_MIN_GAIN = 0.02
_TABLE_BITS = 18
_UINT16_SYMBOL_LIMIT = 1 << 16
# Local operations process this many positions at a time, so that the working set fits in the CPU cache.
_CHUNK_SIZE = 1 << 15


class Grammar(NamedTuple):
    """A compressed sequence. Symbol s is id ``alphabet[s]`` if in range, else the pair ``rules[s - len(alphabet)]``."""

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids at positions [``start``, ``stop``), expanding only the rules that overlap that range."""
        lengths = np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )
        children = self.rules.T.astype(np.int64, order="C")
        offsets = lengths_to_offsets(lengths[self.symbols])
        ids = np.empty(stop - start, self.alphabet.dtype)
        for low in range(start, stop, _CHUNK_SIZE):
            high = min(low + _CHUNK_SIZE, stop)
            span = slice(
                np.searchsorted(offsets, low, "right") - 1,
                np.searchsorted(offsets, high),
            )
            terminals = _expand_to_terminals(
                self.symbols[span], offsets[span] - low, high - low, children, lengths
            )
            ids[low - start : high - start] = self.alphabet[terminals]
        return ids


def _expand_to_terminals(
    symbols: np.ndarray,
    offsets: np.ndarray,
    size: int,
    children: np.ndarray,
    lengths: np.ndarray,
):
    """Expand the symbols at ``offsets`` level by level and return the terminals at positions [0, ``size``)."""
    (left_children, right_children), first_rule = (
        children,
        len(lengths) - children.shape[1],
    )
    symbols = symbols.astype(np.int64)
    terminals = np.empty(size, np.int64)
    while len(symbols):
        # Nonterminals are also written at their start position, and later overwritten by the terminal there.
        terminals[np.maximum(offsets, 0)] = symbols
        nonterminal_idx = np.flatnonzero(symbols >= first_rule)
        rule_idx = symbols[nonterminal_idx] - first_rule
        offsets = offsets[nonterminal_idx]
        left_symbols = left_children[rule_idx]
        right_offsets = offsets + lengths[left_symbols]
        left_in_range = right_offsets > 0
        right_in_range = right_offsets < size
        symbols = np.concatenate(
            [left_symbols[left_in_range], right_children[rule_idx][right_in_range]]
        )
        offsets = np.concatenate(
            [offsets[left_in_range], right_offsets[right_in_range]]
        )
    return terminals


def select_symbol_dtype(alphabet_size: int) -> np.dtype:
    """Return uint16 if it can hold the alphabet plus at least 4096 rules, otherwise uint32."""
    return np.dtype("<u2" if alphabet_size <= _UINT16_SYMBOL_LIMIT - 4096 else "<u4")


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs occurring at least ``_MIN_PAIR_COUNT`` times and their counts, sorted by ascending count."""
    sorted_pairs = np.sort(pairs)
    # A pair that occurs n times gives a run of n - _MIN_PAIR_COUNT + 1 matches in this shifted comparison.
    is_repeat = np.pad(
        sorted_pairs[: 1 - _MIN_PAIR_COUNT] == sorted_pairs[_MIN_PAIR_COUNT - 1 :], 1
    )
    run_starts, run_ends = (
        np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
    )
    counts = run_ends - run_starts + _MIN_PAIR_COUNT - 1
    count_order = np.argsort(counts, kind="stable")
    return sorted_pairs[run_starts][count_order], counts[count_order]


def _find_pair_occurrences(
    pairs: np.ndarray, candidates: np.ndarray, multiplier: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and candidate indices of non-overlapping occurrences, preferring more frequent pairs.

    Lookups use a hash table without chaining. A pair evicted by a collision is retried with the next multiplier.
    """
    bits = 8 * pairs.itemsize
    odd_multiplier = pairs.dtype.type(multiplier >> (64 - bits) | 1)
    shift = bits - _TABLE_BITS
    rank_table = np.zeros(1 << _TABLE_BITS, np.int32)
    pairs_by_rank = np.pad(candidates, (1, 0))
    rank_table[candidates * odd_multiplier >> shift] = np.arange(1, len(candidates) + 1)
    # Adjacent pairs are equal within a run of one symbol, so lower the priority of every second pair to break ties.
    priorities = np.zeros(len(pairs) + 2, np.int32)
    chunk_positions = []
    for low in range(0, len(pairs), _CHUNK_SIZE):
        chunk = pairs[low : low + _CHUNK_SIZE]
        ranks = rank_table.take(chunk * odd_multiplier >> shift, mode="wrap")
        priorities[low + 1 : low + 1 + len(chunk)] = (
            2 * ranks * (pairs_by_rank.take(ranks, mode="wrap") == chunk)
        )
    priorities[2:-1:2] -= 1
    for low in range(0, len(pairs), _CHUNK_SIZE):
        window = priorities[low : low + _CHUNK_SIZE + 2]
        chunk_positions.append(
            low
            + np.flatnonzero(
                window[1:-1] > np.maximum(np.maximum(window[:-2], window[2:]), 0)
            )
        )
    positions = np.concatenate(chunk_positions)
    return positions, (priorities[1:][positions] - 1 >> 1).astype(np.int64)


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs with new symbols, most frequent first, until the gain from a pass is negligible."""
    is_used = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used).astype(ids.dtype)
    symbol_dtype = select_symbol_dtype(len(alphabet))
    pair_dtype = np.dtype(f"<u{2 * symbol_dtype.itemsize}")
    symbol_bits = 8 * symbol_dtype.itemsize
    symbols = (np.cumsum(is_used) - 1).astype(symbol_dtype)[ids]

    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(alphabet), np.int64)
    rng = np.random.default_rng(0)
    min_count = len(ids)
    while (remaining_capacity := (1 << symbol_bits) - len(lengths)) and len(
        symbols
    ) > _MIN_PAIR_COUNT:
        pairs = symbols[:-1].astype(pair_dtype)
        pairs <<= symbol_bits
        pairs |= symbols[1:]
        frequent_pairs, counts = _find_frequent_pairs(pairs)
        if not len(frequent_pairs):
            break
        min_count = max(min(min_count, counts[-1]) // _FREQUENCY_STEP, _MIN_PAIR_COUNT)
        candidates = frequent_pairs[counts >= min_count][-remaining_capacity:]
        positions, pair_idx = _find_pair_occurrences(
            pairs, candidates, int(rng.integers(1 << 64, dtype=np.uint64))
        )
        is_frequent = (
            np.bincount(pair_idx, minlength=len(candidates)) >= _MIN_PAIR_COUNT
        )
        replace_idx = np.flatnonzero(is_frequent[pair_idx])
        positions = positions[replace_idx]
        pair_idx = pair_idx[replace_idx]

        new_rules = np.column_stack(
            [candidates[is_frequent] >> symbol_bits, candidates[is_frequent]]
        ).astype(symbol_dtype)
        symbols[positions] = (len(lengths) + np.cumsum(is_frequent) - 1).astype(
            symbol_dtype
        )[pair_idx]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[1:][positions] = False
        symbols = symbols.compress(keep_mask)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        if min_count == _MIN_PAIR_COUNT and len(positions) <= _MIN_GAIN * len(symbols):
            break
    return Grammar(alphabet, rules, lengths[len(alphabet) :], symbols)
