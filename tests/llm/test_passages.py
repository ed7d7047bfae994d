import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    random_words,
)
from tierline.llm import passage_search
from tierline.llm.passage_rule import PassageRule
from tierline.llm.passages import build_compact_windows, remove_repeated_passages
from tierline.llm.sliding_sets import SlidingSets


def get_subsequence_shingles(text: str) -> list[frozenset]:
    tokens = text.lower().split()
    shingles = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    return [
        frozenset(shingles[start : start + 46]) for start in range(len(shingles) - 45)
    ]


@pytest.mark.parametrize("distinct_values", [1, 5, 2**32])
def test_compact_windows_cover_each_subsequence_of_min_width_once(distinct_values):
    values = (
        np.random.default_rng(0).integers(0, distinct_values, 160).astype(np.uint64)
    )
    bounds, width = np.array([0, 70, 70, 75, 160]), 6
    covered = []
    for node, low, high in zip(*build_compact_windows(values, bounds, width)):
        assert values[node] == values[low:high].min()
        covered += [
            (i, j)
            for i in range(low, node + 1)
            for j in range(node + 1, high + 1)
            if j - i >= width
        ]
    expected = [
        (i, j)
        for low, high in zip(bounds, bounds[1:])
        for i in range(low, high)
        for j in range(i + width, high + 1)
    ]
    assert sorted(covered) == expected


def test_removes_only_exact_and_near_duplicate_passages(spark):
    rng = random.Random(1)
    rows, edge_case_texts = make_edge_case_rows(rng)
    passage = random_words(rng, 120)
    short_text = random_text(rng, 49)
    self_repeated_text = random_text(rng, 70)
    shared_text = " ".join(passage)
    texts = {
        1: f"{random_text(rng, 30)} {shared_text} {random_text(rng, 5)} {short_text}",
        2: f"Before it.\n{shared_text.upper().replace('É', 'é').replace('Ñ', 'ñ')}\nAfter it.",
        3: f"start3 {' '.join([*passage[:60], 'changed', *passage[61:]])} end3",
        4: f"start4 {' '.join([*passage[:55], 'inserted', *passage[55:]])} end4",
        5: f"start {' '.join(passage[20:70])} end",
        6: f"start {short_text} end",
        7: f"{self_repeated_text} and again {self_repeated_text}",
        8: " ".join(rng.sample(passage, len(passage))),
        999: edge_case_texts[906],
    }
    actual = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, [*rows, *texts.items()]))
    )
    cleaned = {
        2: "Before it.\nAfter it.",
        3: "start3 end3",
        4: "start4 end4",
        5: "start end",
        905: "zz ",
        999: "",
    }
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == edge_case_texts | texts | cleaned
    assert [tuple(passage) for passage in actual[2].removed_passages] == [
        (11, 11 + len(shared_text.encode()), 2, 122, [1])
    ]
    assert (
        actual[999].n_removed_words,
        actual[900].n_removed_words,
        actual[900].removed_passages,
    ) == (60_000, 0, [])


def test_recall_and_precision_against_all_pairs_of_subsequences(spark):
    rng = random.Random(2)
    source_passages = [random_words(rng, rng.randint(50, 90)) for _ in range(6)]
    texts = {}
    for doc_id in range(30):
        passage = list(rng.choice(source_passages))
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            passage[rng.randrange(len(passage))] = f"edit{doc_id}"
        texts[doc_id] = " ".join(
            [
                *random_words(rng, rng.randint(0, 20)),
                *passage,
                *random_words(rng, rng.randint(0, 20)),
            ]
        )
    shingle_sets = {
        doc_id: get_subsequence_shingles(text) for doc_id, text in texts.items()
    }
    duplicate_ids = {
        doc_id
        for doc_id, doc_sets in shingle_sets.items()
        if any(
            len(a & b) >= 0.8 * len(a | b)
            for earlier_id in range(doc_id)
            for b in shingle_sets[earlier_id]
            for a in doc_sets
        )
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(
            remove_repeated_passages(make_documents_df(spark, texts))
        ).items()
        if row.n_removed_words
    }
    assert (
        flagged_ids <= duplicate_ids
        and len(flagged_ids) >= 0.9 * len(duplicate_ids) > 10
    )


def test_keeps_frequent_passage_only_in_first_document(spark):
    rng = random.Random(3)
    passage = random_text(rng, 51)
    texts = {doc_id: f"own{doc_id} {passage} end{doc_id}" for doc_id in range(400)}
    actual = collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        doc_id: f"own{doc_id} end{doc_id}" if doc_id else texts[0] for doc_id in texts
    }


def test_removes_duplicate_when_its_shingles_first_occur_in_other_documents(spark):
    rng = random.Random(4)
    passage = random_words(rng, 50)
    texts = {
        doc_id: " ".join(
            [
                *random_words(rng, 40),
                *passage[doc_id : doc_id + 12],
                *random_words(rng, 40),
            ]
        )
        for doc_id in range(0, 45, 5)
    }
    texts |= {
        50: f"{'echo ' * 20}{random_text(rng, 60)}",
        51: "echo " * 70,
        52: f"own {'echo ' * 55}end",
    }
    texts |= {
        doc_id: f"own{doc_id} {' '.join(passage)} end{doc_id}"
        for doc_id in (60, 61, 62)
    }
    actual = collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | {
        52: "own end",
        61: "own61 end61",
        62: "own62 end62",
    }


def replace_words(passage: list[str], *positions: int) -> list[str]:
    return [
        f"edit{position}" if position in positions else word
        for position, word in enumerate(passage)
    ]


def test_removes_near_duplicate_preceded_by_dissimilar_variant_or_fragments(spark):
    rng, texts, cleaned = random.Random(5), {}, {}
    for base_id in range(0, 2_000, 100):
        passage = random_words(rng, 50)
        if base_id % 200:
            earlier_docs = [
                [
                    *random_words(rng, 40),
                    *passage[start : start + 12],
                    *random_words(rng, 40),
                ]
                for start in range(0, 45, 5)
            ]
        else:
            earlier_docs = [replace_words(passage, 10, 40)]
        texts |= {
            base_id + index: " ".join(text)
            for index, text in enumerate([*earlier_docs, passage])
        }
        texts[base_id + 50], cleaned[base_id + 50] = (
            " ".join(replace_words(passage, 25)),
            "",
        )
    actual = collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | cleaned


def test_finds_near_duplicate_source_when_all_its_shingles_are_frequent(spark):
    rng = random.Random(6)
    passage = random_words(rng, 50)
    parts = (passage[:30], passage[20:])
    texts = {
        doc_id: " ".join([*random_words(rng, 30), f"own{doc_id}", *parts[doc_id % 2]])
        for doc_id in range(200)
    }
    texts = {
        doc_id: f"{text} end{doc_id} {random_text(rng, 30)}"
        for doc_id, text in texts.items()
    }
    texts |= {300: " ".join(passage), 301: " ".join(replace_words(passage, 25))}
    actual = collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | {301: ""}
    assert [passage.source_ids for passage in actual[301].removed_passages] == [[300]]


def test_fully_removes_exact_duplicate_when_earlier_document_shares_its_prefix(spark):
    rng, texts, cleaned = random.Random(7), {}, {}
    for base_id in range(0, 200, 10):
        prefix = random_text(rng, 80)
        suffix = random_text(rng, rng.randint(1, 4))
        texts |= {
            base_id: prefix,
            base_id + 1: f"{prefix} {suffix}",
            base_id + 2: f"{prefix} {suffix}",
        }
        cleaned |= {base_id + 1: suffix, base_id + 2: ""}
    actual = collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | cleaned


def near_copies(rng: random.Random, count: int) -> list[list[str]]:
    """Generate near-duplicates of one text, each with a few words deleted or replaced by a stop word or typo."""
    original, copies = random_words(rng, 110), []
    for copy_index in range(count):
        copy = list(original)
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(copy))
            copy[position : position + 1] = rng.choice(
                [[], ["the"], [f"typo{copy_index}"]]
            )
        copies.append(copy)
    return copies


def runs_of_one_word(rng: random.Random, count: int) -> list[list[str]]:
    return [
        [word for word in rng.sample("abcdefg", 4) for _ in range(rng.randint(10, 60))]
        for _ in range(count)
    ]


def brute_force_removable_words(texts: list[list[str]]) -> set[tuple[int, int]]:
    """Return the (doc_id, word index) of each removable word by comparing all pairs of subsequences.

    A word is removable if it lies between shared shingles, in a passage of at least 50 words.
    """
    seen_sets, removable = set(), set()
    for doc_id, text in enumerate(texts):
        doc_sets = get_subsequence_shingles(" ".join(text))
        covered = np.zeros(len(text) + 1, bool)
        for start, a in enumerate(doc_sets):
            shared = set().union(
                *(b for b in seen_sets if 9 * len(a & b) >= 4 * (len(a) + len(b)))
            )
            if positions := [
                i for i in range(start, start + 46) if tuple(text[i : i + 5]) in shared
            ]:
                covered[positions[0] : positions[-1] + 5] = True
        for low, high in np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2):
            removable |= {
                (doc_id, word) for word in range(low, high) if high - low >= 50
            }
        seen_sets.update(doc_sets)
    return removable


def test_word_level_recall_on_near_duplicates_and_runs_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(passage_search, "RUNS_PER_TILE", 2)
    rng = random.Random(8)
    texts = [*near_copies(rng, 40), *runs_of_one_word(rng, 25)]
    actual = remove_repeated_passages(
        make_documents_df(spark, dict(enumerate(map(" ".join, texts))))
    ).collect()
    passages = [
        (row.doc_id, passage) for row in actual for passage in row.removed_passages
    ]
    removed = {
        (doc_id, word)
        for doc_id, passage in passages
        for word in range(passage.first_word, passage.end_word)
    }
    expected = brute_force_removable_words(texts)
    assert removed <= expected and len(removed) >= 0.98 * len(expected) > 4_000


@pytest.mark.parametrize("corpus", [near_copies, runs_of_one_word])
def test_shuffled_rows_scale_linearly_with_group_size(spark, monkeypatch, corpus):
    original_tiled_runs = passage_search.tiled_runs
    shuffled_row_counts = []

    def tiled_runs_spy(*args):
        runs_df = original_tiled_runs(*args)
        shuffled_row_counts[-1] += runs_df.count()
        return runs_df

    monkeypatch.setattr(passage_search, "tiled_runs", tiled_runs_spy)
    for count in (1_000, 4_000):
        shuffled_row_counts.append(0)
        remove_repeated_passages(
            make_documents_df(
                spark, dict(enumerate(map(" ".join, corpus(random.Random(9), count))))
            )
        )
    assert 0 < shuffled_row_counts[1] < 6 * shuffled_row_counts[0]


def test_sliding_sets_match_python_sets():
    rng, width = np.random.default_rng(0), 12
    tokens = rng.integers(0, 2**64, 14, np.uint64)[rng.integers(0, 14, 150)]
    reference_sets = [
        frozenset(tokens[start : start + width].tolist())
        for start in range(len(tokens) - width + 1)
    ]
    sets, (left, right) = SlidingSets(tokens, width), np.triu_indices(
        len(reference_sets)
    )
    pairs = [(reference_sets[a], reference_sets[b]) for a, b in zip(left, right)]
    assert sets.sizes[: len(reference_sets)].tolist() == list(map(len, reference_sets))
    assert (sets.keys[left] == sets.keys[right]).tolist() == [a == b for a, b in pairs]
    similar = [
        index for index, (a, b) in enumerate(pairs) if len(a & b) / len(a | b) >= 0.8
    ]
    assert sets.similar(left, right, 0.8).tolist() == similar


def test_conflicting_columns_empty_input_and_invalid_rule(spark):
    docs = make_documents_df(spark, {1: "a b"}).withColumns(
        {name: lit("mine") for name in ("n_removed_words", "passages", "source_id")}
    )
    row = remove_repeated_passages(docs).first()
    assert (row.n_removed_words, row.passages, row.source_id) == (0, "mine", "mine")
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        PassageRule(min_collisions=7)
