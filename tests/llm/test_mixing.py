import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tierline.llm import mixing
from tierline.llm.mixing import Margin, classify_topic, sample_mixture, word_count

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def compute_shares(rows, column: str, weight_fn) -> dict:
    totals = {}
    for row in rows:
        totals[row[column]] = totals.get(row[column], 0) + weight_fn(row)
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def expected_tokens(row) -> float:
    return row.n_tokens * row.keep_probability


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(8_000):
        source = rng.choices("abc", [6, 3, 1])[0]
        lang = rng.choices(["en", "fr"], [8, 2] if source == "a" else [5, 5])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice("xy" if lang == "en" else "xxy"),
                rng.randint(1, 200),
            )
        )
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("token_share", [0.0005, 0.1, 0.36])
def test_sample_matches_all_target_margins(corpus, token_share):
    targets = {
        "source": {"a": 0.4, "b": 0.35, "c": 0.25},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"x": 0.5, "y": 0.5},
    }
    rows = sample_mixture(
        corpus,
        [Margin(column, weights) for column, weights in targets.items()],
        token_share,
    ).collect()
    assert sum(map(expected_tokens, rows)) == pytest.approx(
        token_share * sum(row.n_tokens for row in rows), rel=0.01
    )
    assert max(row.keep_probability for row in rows) <= 1
    for column, weights in targets.items():
        assert compute_shares(rows, column, expected_tokens) == pytest.approx(
            weights, abs=0.002
        )
        if token_share * len(rows) > 500:
            assert compute_shares(
                rows, column, lambda row: row.n_tokens * row.keep
            ) == pytest.approx(weights, abs=0.05)


def make_slow_convergence_df(spark):
    """Return documents and margins for which raking converges slowly because source and language are highly correlated."""
    cells = [
        ("a", "en", 10**6),
        ("a", "fr", 10**3),
        ("b", "en", 10**3),
        ("b", "fr", 10**6),
    ]
    docs = spark.createDataFrame(
        [(n, source, lang, "x", size) for n, (source, lang, size) in enumerate(cells)],
        SCHEMA,
    )
    return docs, [
        Margin("source", {"a": 0.5, "b": 0.5}),
        Margin("lang", {"en": 0.48, "fr": 0.52}),
    ]


def test_raking_converges_for_small_token_share(spark, caplog):
    rows = sample_mixture(*make_slow_convergence_df(spark), 0.0005).collect()
    assert compute_shares(rows, "source", expected_tokens) == pytest.approx(
        {"a": 0.5, "b": 0.5}, rel=1e-3
    )
    assert (
        max(row.target_miss for row in rows) <= 1e-3
        and "out of reach" not in caplog.text
    )


def test_raking_raises_when_iteration_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROUND_SWEEPS", (1, 2))
    with pytest.raises(mixing.RakingConvergenceError):
        sample_mixture(*make_slow_convergence_df(spark), 0.0005)


def test_keep_probabilities_match_reference_raking(corpus):
    rows = sample_mixture(
        corpus,
        [Margin("source", smoothing=0), Margin("lang", {"en": 1, "fr": 1})],
        0.05,
        tolerance=1e-7,
    ).collect()
    token_counts = np.zeros((3, 2))
    for row in rows:
        token_counts["abc".index(row.source), int(row.lang == "fr")] += row.n_tokens
    raked = token_counts.copy()
    for _ in range(100):
        raked /= raked.sum(axis=1, keepdims=True) * 3
        raked /= raked.sum(axis=0, keepdims=True) * 2
    expected_rates = raked * 0.05 * token_counts.sum() / token_counts
    assert all(
        row.keep_probability
        == pytest.approx(expected_rates["abc".index(row.source), int(row.lang == "fr")])
        for row in rows
    )


def test_handles_edge_case_rows_and_infeasible_targets(spark, caplog):
    rows = [
        (1, "a", "en", "x", 10),
        (1, "a", "en", "x", 10),
        (None, None, None, None, 20),
        (2, "b", "en", "x", None),
        (3, "c", "en", "x", 960),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("mine") for name in ("keep", "cell", "rate", "tokens")}
    )
    result = sample_mixture(
        docs, [Margin("source", {"a": 1, "c": 1, "absent": 5})], 0.5
    ).collect()
    assert {row.source: round(row.keep_probability, 3) for row in result} == {
        "a": 1,
        None: 0,
        "b": 0,
        "c": 0.26,
    }
    assert len(result) == 5 and all(
        (row.cell, row.rate, row.tokens) == ("mine",) * 3 for row in result
    )
    assert "out of reach" in caplog.text

    pooled = sample_mixture(docs, [Margin("source", max_values=1)], 0.5).collect()
    assert [row.keep_probability for row in pooled] == pytest.approx([0.5] * 5)
    assert sample_mixture(docs.limit(0), [Margin("source")], 0.5).count() == 0


@pytest.mark.parametrize("few_cells", [1_000, 0], ids=["in one task", "distributed"])
def test_long_tail_sources_get_equal_token_budgets(spark, monkeypatch, few_cells):
    monkeypatch.setattr(mixing, "FEW_CELLS", few_cells, raising=False)
    sizes = {
        "hot": 20_000,
        None: 500,
        **{f"tail{index}": 300 + index for index in range(100)},
    }
    cells = [
        (source, lang, "x", size)
        for source, size in sizes.items()
        for lang in ("en", None)
    ]
    docs = spark.createDataFrame(
        [(doc_id, *cell) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    rows = sample_mixture(
        docs, [Margin("source", smoothing=0), Margin("lang")], 0.5
    ).collect()
    tokens_per_cell = 0.5 * (sum(sizes.values()) - sizes[None]) / 101
    assert len(rows) == len(cells)
    assert [row.keep_probability for row in rows] == pytest.approx(
        [tokens_per_cell / row.n_tokens if row.source else 0.5 for row in rows]
    )


def test_reports_small_source_that_misses_target(spark, caplog):
    rows = [
        (index, f"source{index}", "en", "x", 1_000 if index < 70 else 1)
        for index in range(71)
    ]
    result = sample_mixture(
        spark.createDataFrame(rows, SCHEMA), [Margin("source", smoothing=0)], 0.5
    ).collect()
    assert [
        (row.keep_probability, round(row.target_miss, 3))
        for row in result
        if row.n_tokens == 1
    ] == [(1, 0.998)]
    assert "out of reach" in caplog.text


def test_word_count_and_classify_topic(spark):
    texts_df = spark.createDataFrame(
        [(None,), ("",), (" Copyright\tme@x ",), ("a " * 300_000,)], "text string"
    )
    result = texts_df.select(
        word_count(col("text")), classify_topic(col("text"))
    ).collect()
    assert list(map(tuple, result)) == [
        (0, "general"),
        (0, "general"),
        (2, "legal"),
        (300_000, "general"),
    ]
