from __future__ import annotations

import heapq
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from equitide.llm.induced_sort import build_suffix_array
from equitide.llm.spill import SpillQueue, Workspace
from tests.llm.corpus import generate_text


def assert_sorted(
    text: bytes, max_lcp: int, suffix_array: np.ndarray, lcp_array: np.ndarray
) -> None:
    assert sorted(suffix_array) == list(range(len(text))) and lcp_array[0] == 0
    for prev, curr, lcp in zip(suffix_array, suffix_array[1:], lcp_array[1:]):
        assert text[prev:] < text[curr:]
        assert lcp == len(
            commonprefix([text[prev : prev + max_lcp], text[curr : curr + max_lcp]])
        )


CHARACTER_RUNS = st.lists(
    st.builds(str.__mul__, st.sampled_from("abc"), st.sampled_from([1, 1, 2, 5, 40]))
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    CHARACTER_RUNS,
    st.integers(1, 4),
    CHARACTER_RUNS,
    st.sampled_from([1, 5, 400]),
    st.sampled_from([0, 2_000]),
)
def test_builds_correct_suffix_and_lcp_arrays(
    pattern, repeats, tail, max_lcp, memory_bytes
):
    text = "".join(pattern * repeats + tail).encode() + b"\0"
    result = build_suffix_array(
        np.frombuffer(text, np.uint8), 256, max_lcp, Workspace(None, memory_bytes)
    )
    assert_sorted(text, max_lcp, *result)


def test_spilling_keeps_peak_memory_below_output_size(tmp_path):
    text = (
        generate_text(1, 9_000) + "a" * 500 + generate_text(1, 6_000)
    ).encode() + b"\0"
    workspace = Workspace(str(tmp_path), memory_bytes=32 << 10)
    tracemalloc.start()
    suffix_array, lcp_array = build_suffix_array(
        np.frombuffer(text, np.uint8), 256, 50, workspace
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert_sorted(text, 50, suffix_array, lcp_array)
    assert peak_bytes < suffix_array.nbytes + lcp_array.nbytes < workspace.spilled_bytes
    assert list(tmp_path.iterdir()) == []


def test_spill_queue_matches_stable_heap(tmp_path):
    rng = random.Random(1)
    workspace = Workspace(str(tmp_path), 2_000)
    queue, heap, num_pushed = SpillQueue(workspace, 2), [], 0
    while num_pushed < 12_000 or heap:
        if num_pushed < 12_000:
            priorities = sorted(
                rng.choices([3, 3, 3, *range(200)], k=rng.randint(0, 60))
            )
            rows = [
                [priority, num_pushed + offset]
                for offset, priority in enumerate(priorities)
            ]
            queue.push(np.array(rows, np.int32).reshape(-1, 2))
            num_pushed += len(rows)
            for row in rows:
                heapq.heappush(heap, row)
        batch = queue.front()[: rng.randint(1, 20)].tolist()
        queue.pop(len(batch))
        assert bool(batch) == bool(heap) and batch == [
            heapq.heappop(heap) for _ in batch
        ]
    assert len(queue.front()) == 0 and workspace.spilled_bytes
