import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)
from tierline.llm.suffix_dedup import remove_duplicate_substrings
from tierline.llm.suffix_sort import sort_suffixes


def brute_force_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            is_duplicate[start : start + length] |= window in seen
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        result[doc_id] = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(), list(
            zip(boundaries[::2], boundaries[1::2])
        )
    return result


def assert_matches_brute_force(result, texts, length):
    actual = collect_by_id(result)
    assert {
        doc_id: (bytes(row.kept), list(map(tuple, row.removed_spans)))
        for doc_id, row in actual.items()
    } == brute_force_dedup(texts, length)
    for doc_id, row in actual.items():
        assert (
            row.n_bytes
            == len((texts[doc_id] or "").encode())
            == len(row.kept) + row.n_removed
        )


@pytest.mark.parametrize("depth, shallow", [(5, 24), (16, 16), (40, 8), (100, 24)])
def test_suffix_sort_is_stable_and_marks_ties(depth, shallow):
    rng = np.random.default_rng(depth)
    data = np.tile(rng.choice(np.array([0, 1, 255], np.uint8), 150), 12)
    data[rng.integers(0, len(data), 25)] = 7
    starts = rng.permutation(len(data) - depth + 1)
    bucket = np.arange(len(starts)) // 700
    order, is_group_start = sort_suffixes(
        data, starts, np.diff(bucket, prepend=-1) > 0, depth, shallow
    )
    keys = [
        (bucket[index], data[start : start + depth].tobytes())
        for index, start in enumerate(starts)
    ]
    assert order.tolist() == sorted(range(len(starts)), key=keys.__getitem__)
    assert is_group_start.tolist() == [
        rank == 0 or keys[order[rank]] != keys[order[rank - 1]]
        for rank in range(len(order))
    ]


def test_duplicates_overlaps_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    rows, texts = make_edge_case_rows(rng)
    passage = random_text(rng, 60)
    min_length_text = passage.encode()[:100].decode(errors="ignore").ljust(100, "x")
    texts |= {
        -3: passage + random_text(rng, 30),
        5: random_text(rng, 20) + passage + random_text(rng, 9) + passage,
        6: "a" * 100,
        7: "a" * 5_000,
        8: "To " * 300 + "é" * 200,
        9: min_length_text[:-1],
        10: passage[:150] + "#" + passage[151:],
        11: texts[906][1_000:9_000],
        12: "b" * 60,
        13: "b" * 60,
        2**62: min_length_text,
    }
    rows += [row for row in texts.items() if not 900 <= row[0] < 1000]
    assert_matches_brute_force(
        remove_duplicate_substrings(make_documents_df(spark, rows)), texts, 100
    )


@pytest.mark.parametrize(
    "length, crowded_above", [(1, 1_000), (12, 1_000), (12, 3), (30, 1)]
)
def test_repetitive_text_with_and_without_skewed_anchors(spark, length, crowded_above):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(12)]
    texts = {
        doc_id: "".join(rng.choices(phrases, k=rng.randint(0, 9)))
        for doc_id in rng.sample(range(500), 120)
    }
    assert_matches_brute_force(
        remove_duplicate_substrings(
            make_documents_df(spark, texts), length, crowded_above
        ),
        texts,
        length,
    )


def test_overwrites_output_columns_and_preserves_others(spark):
    docs = make_documents_df(spark, {1: "x" * 120}).withColumns(
        {name: lit("mine") for name in ("kept", "spans", "fields", "key")}
    )
    row = remove_duplicate_substrings(docs).first()
    assert (bytes(row.kept), row.spans, row.fields, row.key) == (
        b"x",
        "mine",
        "mine",
        "mine",
    )


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "short", 2: "short"}])
def test_removes_nothing_from_empty_null_or_short_input(spark, texts):
    assert_matches_brute_force(
        remove_duplicate_substrings(make_documents_df(spark, texts)), texts, 100
    )
