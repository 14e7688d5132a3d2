from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from equitide.llm import simhash
from equitide.llm.components import connected_components
from equitide.llm.gray_index import GrayIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(code: int) -> int:
    return code - (code >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    majority_bits = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def find_min_reachable_nodes(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_pairs_within_radius(codes, radius: int = 4) -> list:
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(1)
    codes = [rng.getrandbits(64) for _ in range(10)] + [0, UINT64_MASK]
    while len(codes) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 6))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(set(codes))


def test_gray_index_finds_exactly_the_pairs_within_hamming_radius():
    codes = generate_clustered_fingerprints(400)
    code_array = np.array(codes, np.uint64)
    batches = GrayIndex(code_array).search(code_array, 4)
    actual_pairs = [
        (codes[a], codes[b]) for batch in batches for a, b in zip(*batch) if a < b
    ]
    assert sorted(actual_pairs) == find_pairs_within_radius(codes)


def test_codes_sort_in_gray_order(spark):
    ranks = [*range(40), *(2**63 + n for n in range(-3, 3)), UINT64_MASK]
    codes = [to_signed_int64(rank ^ rank >> 1) for rank in ranks]
    ranked_df = simhash.with_gray_rank(
        create_df(spark, zip(sorted(codes)), "code bigint")
    )
    assert [code for _, code in collect_sorted_rows(ranked_df, "rank", "code")] == codes


def test_small_pages_and_longer_prefixes_preserve_connectivity(spark, monkeypatch):
    codes = [to_signed_int64(code) for code in generate_clustered_fingerprints(300)]
    for prefix_threshold, radius in ((simhash.PREFIX_CROWD, 4), (0, 2)):
        monkeypatch.setattr(simhash, "PREFIX_CROWD", prefix_threshold)
        fingerprints_df = create_df(spark, zip(codes), "fingerprint bigint")
        edges = collect_sorted_rows(
            simhash.link_fingerprints(fingerprints_df, radius, page_size=7)
        )
        assert find_min_reachable_nodes(codes, edges) == find_min_reachable_nodes(
            codes, find_pairs_within_radius(codes, radius)
        )


def test_connected_components_handles_paths_hubs_and_duplicate_edges(spark):
    path = random.Random(2).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((199, n) for n in range(100, 150)),
        (7, 7),
        (100, 199),
    ]
    labels = find_min_reachable_nodes({node for edge in edges for node in edge}, edges)
    actual = collect_sorted_rows(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    )
    assert actual == sorted(pair for pair in labels.items() if pair[0] != pair[1])


def make_corpus() -> list[tuple]:
    base = generate_text("base", 1_500)
    near_duplicates = [(10 + n, f"{base} {generate_text(n, 3 * n)}") for n in range(8)]
    unrelated = [(30 + n, generate_text(n, 1 + n)) for n in range(8)]
    blank = [(50, None), (51, ""), (None, " \t\n")]
    normalization_cases = [
        (60, "Ab\x0bÉ\x1cc\xa0d"),
        (61, "aB É\x1cc\xa0D"),
        (62, "ab é\x1cc\xa0d"),
    ]
    edge_cases = [
        (None, base),
        (None, "alone"),
        unrelated[5],
        near_duplicates[3],
        (31, "same id"),
    ]
    edge_cases.append((70, "to " * 70_000))
    return near_duplicates + unrelated + blank + normalization_cases + edge_cases


def reference_components(rows: list[tuple]) -> list[tuple]:
    codes = [reference_fingerprint(text) for _, text in rows]
    labels = find_min_reachable_nodes(codes, find_pairs_within_radius(set(codes)))
    min_doc_ids = {}
    for (doc_id, _), code in zip(rows, codes):
        if doc_id is not None:
            min_doc_ids[labels[code]] = min(
                doc_id, min_doc_ids.get(labels[code], doc_id)
            )
    return [
        (doc_id, code, min_doc_ids.get(labels[code]))
        for (doc_id, _), code in zip(rows, codes)
    ]


def test_simhash_components_match_brute_force(spark):
    expected = reference_components(make_corpus())
    assert len({code for _, code, component in expected if component == 10}) > 2
    actual_df = simhash.simhash_components(
        with_conflicting_columns(create_df(spark, make_corpus()))
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = make_corpus()
    representatives = {
        row
        for row, (doc_id, _, component) in zip(rows, reference_components(rows))
        if doc_id == component
    }
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in representatives
    )


def test_empty_input_returns_no_components(spark):
    assert simhash.simhash_components(create_df(spark, [])).collect() == []
