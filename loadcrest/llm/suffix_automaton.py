"""Periodic run detection in a word sequence, using a suffix automaton whose suffix links form a link-cut tree.

Each state is labelled with the end position of its latest occurrence. Appending a word assigns the new position to all
states from the new state up to the root. This is a single link-cut tree ``access``, which visits amortised O(log n)
preferred paths, each with one label. The deepest visited state on a path gives the length of the common suffix at the
previous and new end positions. If it covers the distance between them, a square (tandem repeat) of that period ends
here. There is no closer occurrence, so the period is minimal and the match extends back to the start of the run.
"""

from collections.abc import Sequence

_ROOT = 1


def _splay(node: int, left: list[int], right: list[int], parents: list[int]) -> int:
    """Rotate ``node`` to the root of its path's splay tree and return the previous root. State 0 is a null sentinel."""
    ancestor = node
    while True:
        parent = parents[node]
        if left[parent] == node:
            same_side, opposite_side = left, right
        elif right[parent] == node:
            same_side, opposite_side = right, left
        else:
            return ancestor
        ancestor = parents[parent]
        same_side[parent] = subtree = opposite_side[node]
        parents[subtree], opposite_side[node], parents[parent] = parent, parent, node
        if same_side[ancestor] == parent:
            same_side[ancestor] = subtree = opposite_side[parent]
            ancestor_parent, opposite_side[parent], parents[ancestor] = (
                parents[ancestor],
                ancestor,
                parent,
            )
        elif opposite_side[ancestor] == parent:
            opposite_side[ancestor] = subtree = same_side[node]
            ancestor_parent, same_side[node], parents[ancestor] = (
                parents[ancestor],
                ancestor,
                node,
            )
        else:
            parents[node] = ancestor
            return parent
        parents[subtree], parents[node] = ancestor, ancestor_parent
        if left[ancestor_parent] == ancestor:
            left[ancestor_parent] = node
        elif right[ancestor_parent] == ancestor:
            right[ancestor_parent] = node
        else:
            return ancestor


def find_runs(
    words: Sequence[int], min_length: int, min_exponent: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for runs of at least ``min_length`` words and ``min_exponent`` >= 2 periods."""
    transitions = [{}, {}]
    last_state = _ROOT
    run_lengths = {}
    # ``parents`` holds each state's splay tree parent or, for a splay root, its path-parent pointer.
    # Only the splay root stores the path's label, ``last_end``.
    link, depth, left, right, parents, last_end = (
        [0] * (2 * len(words) + 2) for _ in range(6)
    )

    for end, word in enumerate(words, 1):
        state, last_state = last_state, len(transitions)
        transitions.append({})
        while state and word not in transitions[state]:
            transitions[state][word] = last_state
            state = link[state]
        suffix = transitions[state][word] if state else _ROOT
        if state and depth[suffix] > depth[state] + 1:
            # Clone ``original`` for its shorter substrings and insert the clone directly above it on the same path.
            original, suffix = suffix, len(transitions)
            transitions.append(transitions[original].copy())
            depth[suffix], link[suffix], link[original] = (
                depth[state] + 1,
                link[original],
                suffix,
            )
            while state and transitions[state][word] == original:
                transitions[state][word] = suffix
                state = link[state]
            last_end[original] = last_end[_splay(original, left, right, parents)]
            left[suffix] = left_subtree = left[original]
            parents[left_subtree], left[original], parents[suffix] = (
                suffix,
                suffix,
                original,
            )
        depth[last_state], link[last_state], parents[last_state] = end, suffix, suffix

        child, state = last_state, suffix
        while state:
            previous_end = last_end[_splay(state, left, right, parents)]
            period = end - previous_end
            if period <= depth[state]:
                length = depth[state] + period
                if length >= min_length and length >= min_exponent * period:
                    run_lengths[end - length, period] = length
            last_end[right[state]], right[state] = previous_end, child
            child, state = state, parents[state]
        last_end[child] = end

    return [
        (start, length, period)
        for (start, period), length in sorted(run_lengths.items())
    ]
