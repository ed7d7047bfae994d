import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_words,
)
from tierline.llm import simhash
from tierline.llm.hamming_trie import find_close_pairs


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    label = {node: node for node in nodes}
    while changed := [(a, b) for a, b in edges if label[a] != label[b]]:
        for a, b in changed:
            label[a] = label[b] = min(label[a], label[b])
    return label


def close(fingerprints: dict[int, int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def make_clustered_values(rng: random.Random, count: int) -> list[int]:
    values = [0, 2**64 - 1]
    while len(values) < count:
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(
            rng.choice(values) ^ flipped_bits
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    return sorted(set(values))


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_finds_each_pair_within_hamming_distance_once(budget):
    values = make_clustered_values(random.Random(budget), 400)
    is_group_start = np.arange(len(values)) % 250 == 0
    actual = [
        pair
        for left, right in find_close_pairs(
            np.array(values, np.uint64), is_group_start, budget
        )
        for pair in zip(left, right)
    ]
    expected = [
        (a, b)
        for a, b in close(dict(enumerate(values)), budget)
        if a // 250 == b // 250
    ]
    assert sorted((min(pair), max(pair)) for pair in actual) == expected


@pytest.mark.parametrize("count", [1, 10**7, 10**11])
def test_at_least_one_blocking_mask_excludes_any_four_flipped_bits(count):
    rng = random.Random(count)
    masks = simhash.build_blocking_masks(count, 4)
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize("largest_trie", [10_000, 8])
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, tmp_path, largest_trie
):
    fingerprints = dict(enumerate(make_clustered_values(random.Random(2), 300)))
    nodes = spark.createDataFrame(
        [(node, bits - (bits >> 63 << 64)) for node, bits in fingerprints.items()],
        "node long, bits long",
    )
    edges = simhash.find_spanning_edges(nodes, 4, largest_trie, str(tmp_path)).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close(fingerprints, 4))


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(3)
    rows, texts = make_edge_case_rows(rng)
    edited_words = random_words(rng, 400)
    for doc_id in range(60):
        edited_words[rng.randrange(400)] = "edit"
        texts[100 - doc_id] = " ".join(edited_words)
    texts |= {
        1: "Éa  B\x0bC\r\nd É",
        2: "Éa b c D É",
        3: "éa b c d é",
        4: "two words",
        5: "a b\x1cc",
    }
    rows += [row for row in texts.items() if row[0] < 900]

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_connected_components(fingerprints, close(fingerprints, 4))
    actual = collect_by_id(
        simhash.find_near_duplicate_groups(
            make_documents_df(spark, rows).withColumn("bits", lit(1))
        )
    )
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == {
        d: (f"{fingerprints[d]:016x}", groups[d]) for d in texts
    }
    assert (
        groups[2] == 1
        and groups[902] == 900
        and len({groups[doc_id] for doc_id in range(41, 101)}) < 20
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = make_documents_df(
        spark, {3: "a b c d", 2: "A b c d", 7: "other"}
    ).withColumn("component_id", lit("mine"))
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [
        (2, "A b c d", "mine"),
        (7, "other", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, {})).count() == 0


def test_blank_documents_form_one_group(spark):
    actual = simhash.find_near_duplicate_groups(
        make_documents_df(spark, {4: None, 5: " "})
    ).collect()
    assert sorted(map(tuple, actual)) == [(4, "0" * 16, 4), (5, "0" * 16, 4)]
