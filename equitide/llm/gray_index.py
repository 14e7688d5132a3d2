"""A hierarchical index for Hamming distance search over 64-bit codes (Tang et al., 2015).

Codes that are close in Gray order share many bits. Each tree node stores, as a mask and a pattern,
the bits common to all codes in its subtree that no ancestor already stores. A search accumulates
the distance as it descends and prunes a subtree once that distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 4
VISIT_BATCH_SIZE = 1 << 15


class GrayIndex:
    """A tree index over codes sorted by Gray rank. ``levels`` is ordered from root to leaves."""

    def __init__(self, codes: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = codes, ~codes
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), FANOUT)
            shared_ones = np.bitwise_and.reduceat(ones, group_starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            masks = (ones | zeros) & ~np.repeat(shared_ones | shared_zeros, FANOUT)[
                : len(ones)
            ]
            self.levels.insert(0, (masks, ones & masks))
            ones, zeros = shared_ones, shared_zeros
        self.levels.insert(0, (ones | zeros, ones))

    def search(
        self, probes: np.ndarray, radius: int, exact_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of (probe, code) pairs within ``radius`` that match on ``exact_bits``.

        Pairs are yielded in batches of bounded size, regardless of the total number of matches.
        """
        exact_mask = np.uint64(exact_bits)
        num_probes = len(probes)
        stack = [
            (
                0,
                np.arange(num_probes),
                np.zeros(num_probes, np.int64),
                np.zeros(num_probes, np.uint8),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > VISIT_BATCH_SIZE:
                stack.append(
                    (depth, *[column[VISIT_BATCH_SIZE:] for column in frontier])
                )
            probe_idx, node_idx, distance = (
                column[:VISIT_BATCH_SIZE] for column in frontier
            )

            masks, patterns = self.levels[depth]
            diff_bits = (probes[probe_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distance <= radius) & (diff_bits & exact_mask == 0)
            )
            probe_idx = probe_idx[matches]
            node_idx = node_idx[matches]
            distance = distance[matches]
            if depth + 1 == len(self.levels):
                yield probe_idx, node_idx
            elif len(matches):
                children = (node_idx[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                valid_idx = np.flatnonzero(children < len(self.levels[depth + 1][0]))
                parents = valid_idx // FANOUT
                stack.append(
                    (
                        depth + 1,
                        probe_idx[parents],
                        children[valid_idx],
                        distance[parents],
                    )
                )
