import random

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_text
from tierline.llm.syncmers import (
    CHARACTER_PATTERN,
    Syncmers,
    jaccard_similarity,
    explode_shared_regions,
    with_fingerprints,
)


@pytest.mark.parametrize("k, s", [(2, 1), (5, 2), (9, 3)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    text = "".join(random.Random(k).choices("abé😀 ", k=300)) + "a" * 20
    smers_df = spark.createDataFrame(
        [(start, *text[start : start + s]) for start in range(len(text) - s + 1)]
    )
    hashes = [
        row[0]
        for row in smers_df.orderBy("_1")
        .select(xxhash64(*smers_df.columns[1:]))
        .collect()
    ]
    windows = [hashes[start : start + k - s + 1] for start in range(len(text) - k + 1)]
    expected = [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    anchors = (
        spark.range(1)
        .select(Syncmers(k, s, CHARACTER_PATTERN).anchors(lit(text)))
        .first()[0]
    )
    assert [anchor.position for anchor in anchors] == expected
    assert max(b - a for a, b in zip(expected, expected[1:])) <= k - s


def test_anchors_are_context_independent(spark):
    rng = random.Random(1)
    passage = random_text(rng, 100)
    passage_fingerprint, document_fingerprint = (
        row.fingerprint
        for row in with_fingerprints(
            make_documents_df(
                spark, {1: passage, 2: f"{random_text(rng, 33)} {passage} end"}
            )
        ).collect()
    )
    assert (
        passage_fingerprint in document_fingerprint
        and len(passage_fingerprint.split()) > 25
    )

    pairs = spark.createDataFrame(
        [(7, f"x y {passage}", f"{random_text(rng, 33)} {passage} end")],
        "pair_id int, left string, right string",
    )
    (region,) = explode_shared_regions(pairs).collect()
    assert region.right_start - region.left_start == 31 and region.length >= 94


def test_shared_regions_match_first_occurrence_reference(spark):
    rng = random.Random(4)
    scheme = Syncmers(3, 1, CHARACTER_PATTERN)
    texts = [
        None,
        "",
        "a",
        *("".join(rng.choices("abcd", k=size)) for size in (5, 40, 40, 300, 300)),
    ]
    rows = [
        (8 * a + b, left, right)
        for a, left in enumerate(texts)
        for b, right in enumerate(texts)
    ]
    pairs = spark.createDataFrame(rows, "pair_id int, left string, right string")
    expected = []
    for pair_id, *sides in pairs.select(
        "pair_id", *(scheme.anchors(col(n)) for n in ("left", "right"))
    ).collect():
        left, right = (
            {anchor.hash: anchor.position for anchor in reversed(side)}
            for side in sides
        )
        diagonals = {}
        for digest in left.keys() & right.keys():
            diagonals.setdefault(right[digest] - left[digest], []).append(left[digest])
        expected += [
            (
                pair_id,
                min(starts),
                min(starts) + offset,
                max(starts) - min(starts) + 3,
                len(starts),
            )
            for offset, starts in diagonals.items()
        ]
    assert sorted(
        map(tuple, explode_shared_regions(pairs, scheme, min_anchors=1).collect())
    ) == sorted(expected)


def test_jaccard_similarity_approximates_text_overlap(spark):
    rng = random.Random(2)
    prefix = random_text(rng, 600)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))
    pairs = [
        (prefix, prefix),
        (f"{prefix} {random_text(rng, 200)}", f"{prefix} {random_text(rng, 200)}"),
        (prefix, random_text(rng, 600)),
        (None, ""),
        (chinese, chinese[:200]),
    ]
    fingerprints = [Syncmers().fingerprint(col(side)) for side in "ab"]
    actual = [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(jaccard_similarity(*fingerprints))
        .collect()
    ]
    assert actual == [
        1,
        pytest.approx(0.6, abs=0.05),
        0,
        1,
        pytest.approx(0.5, abs=0.08),
    ]


def test_fingerprints_all_edge_case_rows_without_python_udfs(spark):
    rows, _ = make_edge_case_rows(random.Random(3))
    fingerprinted_df = with_fingerprints(
        make_documents_df(spark, rows).withColumn("fingerprint", lit(0))
    )
    actual = fingerprinted_df.collect()
    assert len(actual) == len(rows) and all(row.fingerprint for row in actual)
    assert len({row.fingerprint for row in actual}) <= len(
        {row.text or "" for row in actual}
    )
    assert (
        "Python"
        not in fingerprinted_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert with_fingerprints(make_documents_df(spark, {})).count() == 0
