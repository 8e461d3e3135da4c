"""Suffix order of a shard of byte strings by induced sorting."""

from __future__ import annotations

import numpy as np

_LETTERS = 257  # a separator, then the bytes


def _leftmost_smaller(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix is smaller than the next, and where such a run begins."""
    n = len(text)
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run = turns[np.searchsorted(turns, np.arange(n))]
    smaller = np.append(text, 0)[run] < np.append(text, 0)[np.minimum(run + 1, n)]
    smaller[run == n - 1] = False
    return smaller, np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def _spread(places: np.ndarray, letters: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Appends places to the bucket of their letter, in their order."""
    if not len(places):
        return
    order = np.argsort(letters, kind="stable")
    places, letters = places[order], letters[order]
    edges = [0, *(np.flatnonzero(letters[1:] != letters[:-1]) + 1).tolist(), len(places)]
    for a, b in zip(edges, edges[1:]):
        buckets[letters[a]].append(places[a:b])


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order.

    Buckets are visited letter by letter; each suffix puts the one before it in
    its place, larger suffixes from the front, then smaller ones from the back.
    """

    def visit(letters: range, starts: list[list[np.ndarray]], wanted: np.ndarray, made: list[list[np.ndarray]]) -> None:
        for c in letters:
            k, seeds_left = 0, bool(starts[c])
            while k < len(made[c]) or seeds_left:
                if k < len(made[c]):
                    # What these put into their own bucket follows them all.
                    now, k = np.concatenate(made[c][k:]), len(made[c])
                else:
                    now, seeds_left = np.concatenate(starts[c]), False
                before = now[now > 0] - 1
                before = before[wanted[before]]
                if len(before):
                    _spread(before, text[before], made)

    seeded, larger, small = ([[] for _ in range(_LETTERS)] for _ in range(3))
    _spread(seeds, text[seeds], seeded)
    # The last suffix has nothing after it and so leads its bucket.
    larger[text[-1]].append(np.array([len(text) - 1]))
    visit(range(_LETTERS), seeded, ~smaller, larger)
    visit(range(_LETTERS - 1, -1, -1), [[np.concatenate(b)[::-1]] if b else [] for b in larger], smaller, small)
    parts = []
    for c in range(_LETTERS):
        parts.extend(larger[c])
        parts.extend(p[::-1] for p in reversed(small[c]))
    return np.concatenate(parts)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (letters 0 to 256) ordered by their first ``depth`` letters at least.

    The substrings between leftmost-smaller places are named in their order; the
    shorter text of names is sorted by doubling, each round joining the ranks of
    neighbours, until a rank covers ``depth`` letters. All other suffixes follow
    by induction, in linear time.
    """
    smaller, starts = _leftmost_smaller(text)
    if len(starts) > 1:
        order = _induced(text, smaller, starts)
        leftmost = np.zeros(len(text), dtype=bool)
        leftmost[starts] = True
        order = order[leftmost[order]]
        ends = np.append(starts[1:], len(text) - 1) + 1
        length = np.zeros(len(text), dtype=np.int64)
        length[starts] = ends - starts
        new = length[order[1:]] != length[order[:-1]]
        alike = np.flatnonzero(~new)
        a, b, size, k = order[alike], order[alike + 1], length[order[alike]], 0
        while len(alike):
            differs = text[a + k] != text[b + k]
            new[alike[differs]] = True
            k += 1
            going = ~differs & (size > k)
            alike, a, b, size = alike[going], a[going], b[going], size[going]
        rank = np.zeros(len(text), dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], new]))
        ranks, covered = rank[starts], 1
        while covered < depth and ranks.max() < len(starts):
            following = np.append(ranks[covered:], np.zeros(min(covered, len(ranks)), dtype=np.int64))
            ranks = np.unique(ranks * (len(starts) + 1) + following, return_inverse=True)[1] + 1
            covered *= 2
        starts = starts[np.argsort(ranks, kind="stable")]
    return _induced(text, smaller, starts)


def common_prefixes(hashes: list[np.ndarray], order: np.ndarray, depth: int) -> np.ndarray:
    """Per place in the text, the letters its suffix shares with the one ordered before it, up to ``depth``.

    ``hashes[b]`` holds the hash of ``2 ** b`` letters from each place on; a
    length is found from its highest bit down.
    """
    n = len(order)
    before = np.empty(n, dtype=np.int64)
    before[order[1:]], before[order[0]] = order[:-1], n
    shared, here = np.zeros(n, dtype=np.int64), np.arange(n)
    for b in range(len(hashes) - 1, -1, -1):
        i, j = here + shared, before + shared
        inside = np.flatnonzero((np.maximum(i, j) < len(hashes[b])) & (shared + (1 << b) <= depth))
        shared[inside[hashes[b][i[inside]] == hashes[b][j[inside]]]] += 1 << b
    return shared
