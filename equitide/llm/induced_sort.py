"""Build suffix and LCP arrays by induced sorting in external memory (Bingmann et al., 2013).

A suffix is L-type if it is larger than the next one, and S-type otherwise. A leftmost S-type (LMS)
suffix is an S-type suffix that follows an L-type one. Once the LMS suffixes are sorted, an
ascending pass induces the order of the L-type suffixes and a descending pass that of the rest. The
LMS suffixes are sorted by ranking the LMS substrings and recursing on the reduced text of ranks.

Instead of writing to buckets, a pass pops suffix tuples from a disk-backed priority queue and
pushes each one's predecessor, along with its longest common prefix (LCP) length with the tuple
pushed before it. Tuples are popped in batches, each ending before a pushed predecessor could sort
ahead of the next tuple. Every array that scales with the text is allocated in the workspace and
processed in blocks. The recursion ends once the reduced text is small enough to sort in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from equitide.llm.spill import SpillQueue, Workspace, stable_argsort

# Tuple layout: priority (twice the first symbol, plus one for a seed), position, the predecessor's
# priority, and one int32 whose int16 halves hold the LCP and the leading run length.
PRIORITY, POSITION, NEXT_PRIORITY = 0, 1, 2
COMMON_HALF, RUN_HALF = 6, 7
NO_PREDECESSOR = 2**31 - 1
MAX_SYMBOLS = 2**30 - 1
MAX_CAP = 2**15 - 2
# In-memory sort: bit width of each of the three fields packed into a key, and the memory budget.
RANK_BITS = 21
BYTES_PER_SYMBOL_IN_MEMORY = 192

# Sorted suffixes: positions, LCPs with the previous suffix, and leading run lengths.
Suffixes = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, cap: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of ``text``, with LCP values limited to ``cap``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique zero sentinel.
    """
    if len(text) > MAX_SYMBOLS or not 0 < cap <= MAX_CAP:
        raise ValueError(
            f"At most {MAX_SYMBOLS} symbols and a cap of 1 to {MAX_CAP} fit a tuple"
        )
    if len(text) <= min(
        max(workspace.memory_bytes // BYTES_PER_SYMBOL_IN_MEMORY, 1), 1 << RANK_BITS
    ):
        return _sort_in_memory(text, cap)

    lms_positions = _find_lms_positions(text, workspace)
    reduced_text, num_ranks = _rank_lms_substrings(
        text, alphabet_size, lms_positions, workspace
    )
    seeds = _iter_sorted_lms_suffixes(
        text,
        lms_positions,
        *build_suffix_array(reduced_text, num_ranks, cap, workspace),
        cap,
        workspace,
    )
    return _induce_all(text, alphabet_size, seeds, cap, workspace)


def _sort_in_memory(text: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling, sorting tied suffixes by rank pairs."""
    order = stable_argsort(text)
    ranks = np.zeros(len(text), np.int32)
    ranks_by_span = {}
    tied = np.arange(len(text))
    keys = text.take(order)
    span = 1
    while len(tied):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[order.take(tied)] = np.maximum.accumulate(tied * is_group_start[:-1])
        if span <= cap:
            ranks_by_span[span] = ranks.copy()
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        starts = order.take(tied)
        keys = ranks.take(starts).astype(np.int64)
        for field in (ranks[span:].take(starts), starts):
            keys <<= RANK_BITS
            keys |= field
        keys.sort()
        order[tied] = keys & ((1 << RANK_BITS) - 1)
        keys >>= RANK_BITS
        span *= 2

    previous = order[:-1].copy()
    current = order[1:].copy()
    for span, ranks in reversed(ranks_by_span.items()):
        step = span * (ranks.take(previous) == ranks.take(current))
        previous += step
        current += step
    return order.astype(np.int32), np.append(
        0, np.minimum(current - order[1:], cap)
    ).astype(np.int16)


def _find_lms_positions(text: np.ndarray, workspace: Workspace) -> np.ndarray:
    """Return the start positions of all LMS suffixes, including the final sentinel."""
    lms_positions = workspace.zeros(len(text) // 2 + 1, np.int32)
    count = 0
    change_positions = np.zeros(0, np.int64)
    is_decrease = np.zeros(0, bool)
    for block in workspace.blocks(len(text) - 1):
        previous, current = text[block], text[1:][block]
        change_offsets = np.flatnonzero(previous != current)
        change_positions = np.concatenate(
            [change_positions[-1:], change_offsets + block.start + 1]
        )
        is_decrease = np.concatenate(
            [is_decrease[-1:], previous[change_offsets] > current[change_offsets]]
        )
        block_lms = change_positions[:-1][is_decrease[:-1] & ~is_decrease[1:]]
        lms_positions[count : count + len(block_lms)] = block_lms
        count += len(block_lms)
    lms_positions[count] = len(text) - 1
    return lms_positions[: count + 1]


def _common_prefix_lengths(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the LCP length for each pair of distinct start positions, up to ``max_lengths``."""
    lengths = np.zeros(len(left_starts), np.int32)
    active_pairs, offset = np.flatnonzero(max_lengths > 0), 0
    while len(active_pairs):
        width = max(1, min(offset, len(left_starts) // (8 * len(active_pairs))))
        steps = np.arange(offset, offset + width)[:, None]
        left, right = (
            text.take(starts[active_pairs] + steps, mode="clip")
            for starts in (left_starts, right_starts)
        )
        matches = (
            left == right
            if len(steps) == 1
            else np.logical_and.accumulate(left == right)
        )
        lengths[active_pairs] = offset + matches.sum(axis=0)
        offset += len(steps)
        active_pairs = active_pairs[matches[-1] & (max_lengths[active_pairs] > offset)]
    return np.minimum(lengths, np.maximum(max_lengths, 0))


def _rank_lms_substrings(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    workspace: Workspace,
) -> tuple[np.ndarray, int]:
    """Return the rank of each LMS substring and the number of distinct ranks."""
    # LMS positions are never adjacent, so position // 2 is a unique key.
    lms_indices = workspace.zeros(len(text) // 2 + 1, np.int32)
    for block in workspace.blocks(len(lms_positions)):
        lms_indices[lms_positions[block] >> 1] = np.arange(block.start, block.stop)

    def iter_unsorted_seeds() -> Iterator[Suffixes]:
        for block in workspace.blocks(len(lms_positions)):
            yield lms_positions[block].take(
                stable_argsort(text.take(lms_positions[block]))
            ), 0, 0

    # Inducing from LMS suffixes in any order sorts them by their LMS substrings.
    positions, _ = _induce_all(text, alphabet_size, iter_unsorted_seeds(), 0, workspace)
    ranks = workspace.zeros(len(lms_positions), np.int32)
    last_rank = 0
    sorted_indices = np.zeros(0, np.int32)
    for block in workspace.blocks(len(text)):
        candidates = lms_indices.take(positions[block] >> 1)
        sorted_indices = np.concatenate(
            [
                sorted_indices[-1:],
                candidates[lms_positions[candidates] == positions[block]],
            ]
        )
        starts = lms_positions.take(sorted_indices)
        lengths = lms_positions.take(sorted_indices + 1, mode="clip") - starts + 1
        max_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
        differs = (
            _common_prefix_lengths(text, starts[:-1], starts[1:], max_lengths)
            < lengths[1:]
        )
        ranks[sorted_indices[1:]] = last_rank + np.cumsum(differs)
        last_rank += int(differs.sum())
    return ranks, last_rank + 1


def _iter_sorted_lms_suffixes(
    text: np.ndarray,
    lms_positions: np.ndarray,
    reduced_order: np.ndarray,
    reduced_lcp: np.ndarray,
    cap: int,
    workspace: Workspace,
) -> Iterator[Suffixes]:
    """Map the reduced text's suffix and LCP arrays back to sorted LMS suffixes of ``text``."""
    yield lms_positions[-1:], 0, 1
    for block in workspace.blocks(len(reduced_order) - 1):
        previous = reduced_order[block]
        current = reduced_order[1:][block]
        num_shared = reduced_lcp[1:][block]
        starts = lms_positions.take(current)
        mismatch_starts = lms_positions.take(current + num_shared)
        lcp = np.minimum(mismatch_starts - starts, cap)
        lcp += _common_prefix_lengths(
            text, lms_positions.take(previous + num_shared), mismatch_starts, cap - lcp
        )
        yield starts, lcp, 1 + _common_prefix_lengths(
            text, starts, starts + 1, np.full(len(current), cap - 1)
        )


def _induce_all(
    text: np.ndarray,
    alphabet_size: int,
    lms_suffixes: Iterable[Suffixes],
    cap: int,
    workspace: Workspace,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all suffixes in ascending order with their LCPs. A ``cap`` of zero skips the LCPs."""

    def iter_l_types_descending() -> Iterator[Suffixes]:
        columns = _InductionPass(
            text, alphabet_size, cap, workspace, falling=False
        ).run(lms_suffixes)
        for block in workspace.blocks(len(columns[0])):
            yield tuple(column[block] for column in columns)
        yield np.array([len(text) - 1]), 0, 1

    return _InductionPass(text, alphabet_size, cap, workspace, falling=True).run(
        iter_l_types_descending()
    )[:2]


class _InductionPass:
    """One induced sorting pass. A descending (``falling``) pass reverses the alphabet order."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        cap: int,
        workspace: Workspace,
        falling: bool,
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.cap = cap
        self.space = workspace
        self.falling = falling
        self.queue = SpillQueue(workspace, 4)
        self.popped = 0
        self.last_popped = np.full((1, 4), -2, np.int32)
        # Per symbol: 1-based rank of the last suffix whose predecessor starts with that symbol.
        self.last_pusher = workspace.zeros(alphabet_size if cap else 0, np.int32)
        # Per length: 1-based rank of the last suffix whose LCP is at most that length.
        self.last_within = np.zeros(cap + 1, np.int32)

    def run(self, seeds: Iterable[Suffixes]) -> Suffixes:
        """Return the induced suffixes in reverse order. A descending pass includes the seeds."""
        for positions, lcp, run_lengths in seeds:
            self.queue.push(
                self._tuples(
                    self._priorities(positions) + 1, positions, lcp, run_lengths
                )
            )

        size, count = len(self.text), 0
        positions = self.space.zeros(size, np.int32)
        lcp, run_lengths = (self.space.zeros(size + 1, np.int16) for _ in range(2))
        for batch in self._lots():
            output_rows = (
                batch
                if self.falling
                else batch.compress(batch[:, PRIORITY] & 1 == 0, axis=0)
            )
            output_slice = slice(count, count := count + len(output_rows))
            positions[output_slice] = output_rows[:, POSITION]
            if self.cap:
                int16_view = output_rows.view(np.int16)
                lcp[output_slice], run_lengths[output_slice] = (
                    int16_view[:, COMMON_HALF],
                    int16_view[:, RUN_HALF],
                )
        return (
            positions[:count][::-1],
            lcp[1 : count + 1][::-1],
            run_lengths[:count][::-1],
        )

    def _lots(self) -> Iterator[np.ndarray]:
        """Drain the queue in priority order, yielding batches and pushing their predecessors."""
        window = self.space.block
        while len(front := self.queue.front()[:window]):
            is_preempted = front[1:, PRIORITY] > np.minimum.accumulate(
                front[:-1, NEXT_PRIORITY]
            )
            batch = front[: 1 + is_preempted.searchsorted(True)]
            window = max(4 * len(batch), window // 2, 64)
            self.queue.pop(len(batch))
            predecessors = self._predecessors(batch)
            yield batch
            if (
                len(predecessors)
                and predecessors[0, NEXT_PRIORITY] == batch[-1, PRIORITY]
            ):
                yield from self._walk_runs(predecessors)
            self.queue.push(predecessors)

    def _walk_runs(self, predecessors: np.ndarray) -> Iterator[np.ndarray]:
        """Advance the next tuples through runs of a repeated symbol, many positions at a time.

        This bypasses the queue, where they would advance round-robin by one position per batch.
        """
        priority = predecessors[0, PRIORITY]
        active_rows = predecessors[
            : np.count_nonzero(predecessors[:, PRIORITY] == priority)
        ]
        front_priority = self.queue.front()[:1, PRIORITY]
        positions = active_rows[:, POSITION].copy()
        if (active_rows[:, NEXT_PRIORITY] != priority).any() or (
            front_priority == priority
        ).any():
            return
        steps = np.arange(
            min(self.space.block // len(active_rows) + 1, positions.min()) + 1
        )[:, None]
        in_run = (self.text.take(positions - steps) == self.text[positions[0]]).all(
            axis=1
        )
        steps = steps[np.logical_and.accumulate(in_run)]

        lcp, run_lengths = (
            active_rows.view(np.int16)[:, field] + steps
            for field in (COMMON_HALF, RUN_HALF)
        )
        if self.cap:
            # Tuples popped since the last active row's successor bound the LCP between the first two rounds.
            boundary_lcp = self.last_within.searchsorted(
                self.last_pusher[priority >> 1], "right"
            )
            lcp[1:, 0] -= max(lcp[0, 0] - boundary_lcp, 0)
        lcp, run_lengths = (
            np.minimum(lengths, self.cap).ravel() for lengths in (lcp, run_lengths)
        )
        rows = self._tuples(priority, (positions - steps).ravel(), lcp, run_lengths)
        output_rows, active_rows[:] = (
            rows[: -len(active_rows)],
            rows[-len(active_rows) :],
        )
        if self.cap:
            self._note_popped(output_rows)
            self.last_pusher[priority >> 1] = self.popped
        yield output_rows

    def _priorities(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.text.take(positions).astype(np.int32, copy=False)
        return 2 * (self.alphabet - 1 - symbols if self.falling else symbols)

    def _tuples(self, priorities, positions, lcp, run_lengths) -> np.ndarray:
        rows = np.empty((len(positions), 4), np.int32)
        rows[:, PRIORITY], rows[:, POSITION] = priorities, positions
        next_priorities = self._priorities(positions - 1)
        can_induce = (next_priorities >= priorities) & (positions > 0)
        rows[:, NEXT_PRIORITY] = np.where(can_induce, next_priorities, NO_PREDECESSOR)
        int16_view = rows.view(np.int16)
        int16_view[:, COMMON_HALF], int16_view[:, RUN_HALF] = lcp, run_lengths
        return rows

    def _predecessors(self, batch: np.ndarray) -> np.ndarray:
        inducing_idx = (batch[:, NEXT_PRIORITY] != NO_PREDECESSOR).nonzero()[0]
        inducing_idx = inducing_idx.take(
            stable_argsort(batch[:, NEXT_PRIORITY][inducing_idx])
        )
        rows = batch.take(inducing_idx, axis=0)
        priorities = rows[:, NEXT_PRIORITY]
        lcp = 0
        run_lengths = 0
        if self.cap:
            lcp = self._common_prefixes(batch, inducing_idx, priorities >> 1)
            run_lengths = (priorities == rows[:, PRIORITY]) * rows.view(np.int16)[
                :, RUN_HALF
            ]
            run_lengths = np.minimum(run_lengths + 1, self.cap)
        return self._tuples(priorities, rows[:, POSITION] - 1, lcp, run_lengths)

    def _common_prefixes(
        self, batch: np.ndarray, inducing_idx: np.ndarray, symbols: np.ndarray
    ):
        """Return each predecessor's LCP with the previous one that starts with the same symbol.

        This is one plus the minimum LCP of the tuples popped between their two successors.
        """
        # A symbol's first seed follows its induced suffixes, so its LCP is the shorter leading run.
        rows = np.concatenate([self.last_popped, batch])
        run_lengths = rows.view(np.int16)[:, RUN_HALF]
        priorities = rows[:, PRIORITY]
        boundaries = (priorities[1:] ^ priorities[:-1] == 1).nonzero()[0]
        batch.view(np.int16)[boundaries, COMMON_HALF] = np.minimum(
            run_lengths[boundaries], run_lengths[boundaries + 1]
        )
        lcp = np.append(batch.view(np.int16)[:, COMMON_HALF], np.int16(0))

        previous_ranks = self.last_pusher.take(symbols)
        min_lcp = np.minimum.accumulate(lcp).take(inducing_idx)
        is_group_start = np.ones(len(inducing_idx), bool)
        if len(inducing_idx):
            is_group_start[1:] = symbols[1:] != symbols[:-1]
            np.copyto(
                min_lcp[1:],
                np.minimum.reduceat(lcp, inducing_idx + 1)[:-1],
                where=~is_group_start[1:],
            )
        previous_ranks = previous_ranks[is_group_start]
        previous_min_lcp = np.where(
            previous_ranks, self.last_within.searchsorted(previous_ranks, "right"), -1
        )
        min_lcp[is_group_start] = np.minimum(min_lcp[is_group_start], previous_min_lcp)

        self.last_pusher[symbols] = inducing_idx + (self.popped + 1)
        self._note_popped(batch)
        return np.minimum(min_lcp + 1, self.cap)

    def _note_popped(self, batch: np.ndarray) -> None:
        ranks = np.arange(self.popped + 1, self.popped + 1 + len(batch), dtype=np.int32)
        self.last_within[batch.view(np.int16)[:, COMMON_HALF]] = ranks
        np.maximum.accumulate(self.last_within, out=self.last_within)
        self.popped, self.last_popped = self.popped + len(batch), batch[-1:]
