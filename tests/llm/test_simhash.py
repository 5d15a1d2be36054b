"""Test SimHash fingerprints and connected components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from clicktrail.llm import plans, simhash
from tests import brute_force
from tests.helpers import NO_BROADCAST, create_df, rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    records,
    read_table_records,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_job_components_match_brute_force(spark, sample_dir):
    fingerprints = [
        fingerprint(doc["text"]) for doc in read_table_records(sample_dir, "documents")
    ]
    component_ids = dict(
        brute_force.components(find_near_duplicate_pairs(fingerprints, 4))
    )
    assert component_ids
    expected = [
        (n, f"{fp:016x}", component_ids.get(n, n)) for n, fp in enumerate(fingerprints)
    ]
    assert rows(plans.near_duplicate_texts(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "key_segments", "part_size"),
    [(4, 3, 1024), (4, 4, 5), (4, 1, 16), (7, 2, 1024), (1, 3, 4)],
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, distance, key_segments, part_size
):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, n_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(500)]
    neighbours = [
        flip_random_bits(centre, distance + index % 5 // 4)
        for index, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, distance + 2)) for _ in range(150)
    ]
    fingerprints = sorted(
        {fp - 2**63 for fp in [*centres, *neighbours, *dense_cluster]}
    )
    edges_df = simhash.find_fingerprint_edges(
        create_df(spark, "node long", list(zip(fingerprints))),
        distance,
        key_segments,
        part_size,
    )
    expected_edges = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_near_duplicate_pairs(fingerprints, distance)
    ]
    assert brute_force.components(rows(edges_df)) == brute_force.components(
        expected_edges
    )


def test_edge_case_fingerprints_match_reference(spark):
    actual = records(
        create_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
            "print", simhash.fingerprint("text")
        )
    )
    assert [row["print"] % 2**64 for row in actual] == list(
        map(fingerprint, EDGE_CASE_TEXTS)
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 5000)
    short_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    docs = [
        (3, long_text),
        (2, f"{long_text} more"),
        (None, long_text),
        (4, short_text),
        (4, short_text),
        (4, short_text.upper()),
    ]
    docs = create_df(
        spark,
        "doc_id long, text string",
        [*docs, (6, None), (7, " "), (None, null_id_text), (None, null_id_text)],
    )
    with settings(spark, NO_BROADCAST):
        actual = records(simhash.drop_near_duplicates(with_conflicting_columns(docs)))
    expected = [
        (2, f"{long_text} more"),
        (4, short_text),
        (6, ""),
        (None, null_id_text),
    ]
    assert [(row["doc_id"], (row["text"] or "").lower()) for row in actual] == expected
