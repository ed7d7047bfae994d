import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_words
from tierline.llm import quality
from tierline.llm.arrays import GOLDEN_GAMMA, SpanHasher, Texts, mix64
from tierline.llm.cumulative_link import Features, fit_cumulative_link


def make_synthetic_text(rng: random.Random, grade: int) -> str:
    """Generate junk text (grade 0), prose with synthetic insults (grade 1) or clean prose (grade 2)."""
    tokens = random_words(rng, rng.randint(30, 300))
    if grade == 0:
        return rng.choice(
            [
                "!! ".join(tokens).upper(),
                " | ".join(tokens),
                " ".join(tokens[:1] * len(tokens)),
            ]
        )
    return " ".join(
        tokens + rng.sample(["grolk", "snarf", "blurgh", "wazzle"], 2) * (grade == 1)
    )


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, 4))
    rating = np.searchsorted(
        [-1.0, 0.5, 2.0], matrix @ [1.5, -1.0, 0, 0] + rng.logistic(size=len(matrix))
    )
    row, feature_id = np.indices(matrix.shape).reshape(2, -1)
    feature_ids, weights, thresholds = fit_cumulative_link(
        Features(row, feature_id, matrix.ravel()), rating, 4, sparsity=1.0
    )
    assert np.bincount(feature_ids, weights, 4) == pytest.approx(
        [1.5, -1.0, 0, 0], abs=0.12
    )
    assert thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.12)


def extract_word_features(
    text: str, feature_mask: np.ndarray | None = None
) -> dict[int, float]:
    _, feature_ids, values = quality.extract_hashed_features(
        Texts.of(pa.array([text.encode()])), SpanHasher(), feature_mask
    )
    return {
        int(feature_id): float(value)
        for feature_id, value in zip(feature_ids, values)
        if feature_id < quality.NUM_WORD_FEATURES
    }


@pytest.mark.parametrize(
    "uses, others, value", [(1, 99, 1.0), (3, 397, 1.0), (1, 0, 2.0), (1, 100_000, 0.2)]
)
def test_word_feature_value_is_clipped_term_frequency(uses, others, value):
    (feature_id,) = extract_word_features("zap")
    feature_mask = np.arange(quality.NUM_WORD_FEATURES) == feature_id
    text = "Zap " * uses + "ba " * others
    assert extract_word_features(text)[feature_id] == value and extract_word_features(
        text, feature_mask
    ) == {feature_id: value}


def test_inflected_forms_share_only_stem_features():
    assert (
        len(
            extract_word_features("grolking").keys()
            & extract_word_features("grolked").keys()
        )
        == 2
    )
    assert (
        not extract_word_features("grol").keys()
        & extract_word_features("grolked").keys()
    )


def plain_hash(token: bytes) -> int:
    total = sum(
        byte * pow(GOLDEN_GAMMA, power, 2**64)
        for power, byte in enumerate(token.lower(), 1)
    )
    return int(mix64(np.array([total % 2**64], np.uint64))[0])


def reference_features(text: str) -> dict[int, float]:
    tokens = re.findall(rb"[0-9A-Za-z\x80-\xff]+", text.encode())
    stems = [
        word[:size]
        for word in tokens
        for size in quality.STEM_BYTES
        if len(word) > size
    ]
    word_counts = Counter(
        h % quality.NUM_WORD_FEATURES
        for h in [*map(plain_hash, tokens), *(plain_hash(s) + 1 for s in stems)]
    )
    symbols = re.findall(rb"[^0-9A-Za-z\x80-\xff\s]+", text.encode())
    shape_counts = Counter(
        2 + plain_hash(run) % (quality.NUM_SHAPE_FEATURES - 2) for run in symbols
    )
    shape_counts[quality.CAPITALS] = sum(
        len(word) > 1 and word[-1:].isupper() for word in tokens
    )
    shape_counts[quality.ECHO] = sum(
        word.lower() == next_word.lower() for word, next_word in zip(tokens, tokens[1:])
    )
    return {
        feature_id: min(max(150 * count / (len(tokens) + 50), 0.2), 2)
        for feature_id, count in word_counts.items()
    } | {
        quality.NUM_WORD_FEATURES + shape: 10 * min(count / (len(tokens) + 10), 1)
        for shape, count in shape_counts.items()
    }


def test_grades_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = {doc_id: make_synthetic_text(rng, doc_id % 3) for doc_id in range(30)} | {
        30: "Ab ab AB, été!?\n#",
        31: "$",
    }
    features = {doc_id: reference_features(text) for doc_id, text in texts.items()}
    weights = {
        feature_id: rng.gauss(0, 0.1)
        for feature_id in sorted(set().union(*features.values()))
    }
    model = quality.OrdinalModel(
        np.array(list(weights)), np.array(list(weights.values())), (-0.5, 0.7)
    )
    for row in quality.grade(
        make_documents_df(spark, texts), model, min_grade=2
    ).collect():
        score = sum(
            weights[feature_id] * value
            for feature_id, value in features[row.doc_id].items()
        )
        tail_probs = [
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        ]
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            (sum(tail_probs), tail_probs[1])
        )
        assert row.keep == (tail_probs[1] >= 0.5)


def test_grades_held_out_documents_accurately(spark):
    rng = random.Random(1)
    grades = {doc_id: rng.choice([0, 1, 2, 2, 2]) for doc_id in range(900)}
    docs = make_documents_df(
        spark,
        {doc_id: make_synthetic_text(rng, grade) for doc_id, grade in grades.items()},
    )
    train_labels = [
        *list(grades.items())[:600],
        (1, None),
        (2, 9),
        (None, 0),
        (5_000, 0),
        (3, 2),
    ]
    graded = quality.grade(
        docs.filter("doc_id >= 600"),
        quality.fit(docs, make_ratings_df(spark, train_labels), 3, max_rows=500),
        min_grade=2,
    ).collect()
    assert np.mean([row.keep == (grades[row.doc_id] == 2) for row in graded]) >= 0.97
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in graded]) < 0.2
    )


@pytest.mark.parametrize("known", [[], [(904, 2), (906, 2), (900, 2), (903, 2)]])
def test_grades_all_edge_case_rows_and_rejects_only_blank_text(spark, known):
    rows, _ = make_edge_case_rows(random.Random(2))
    docs = make_documents_df(spark, rows).withColumns(
        {"keep": lit("mine"), "grade": lit("mine")}
    )
    graded = quality.grade(
        docs, quality.fit(docs, make_ratings_df(spark, known), 3), min_grade=2
    ).collect()
    assert len(graded) == len(rows)
    assert all(
        row.keep == bool((row.text or "").strip()) and row.grade == "mine"
        for row in graded
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, {})
    assert (
        quality.grade(
            docs, quality.fit(docs, make_ratings_df(spark, [(1, 0)]), 2), min_grade=1
        ).count()
        == 0
    )
