"""Tests for the toxicity classifier. The insults and the surrounding text are synthetic."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_words,
)
from tierline.llm import queries, toxicity
from tierline.llm.arrays import SpanHasher, Texts
from tierline.llm.noisy_or import PRIOR_STRENGTH, PRIOR_TERMS, Bags, loss_and_gradient
from tierline.sources.tables import read_input

INSULTS = ("grobnik", "zzarfle", "quonk")


def make_sentence(rng: random.Random, insult: str | None = None) -> str:
    words = random_words(rng, rng.randint(3, 12))
    if insult:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_document(
    rng: random.Random, num_sentences: int, toxic_sentence: str | None = None
) -> str:
    sentences = [make_sentence(rng) for _ in range(num_sentences)]
    if toxic_sentence:
        sentences.insert(rng.randint(0, num_sentences), toxic_sentence)
    return "".join(text + rng.choice([". ", "! ", "?\t", "\n"]) for text in sentences)


def get_offending_spans(text: str, row) -> list[str]:
    return [text.encode()[span.start : span.end].decode() for span in row.offending]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(0)
    toxic_sentences = {
        n: make_sentence(rng, rng.choice(INSULTS) + rng.choice(["", "s", "ed"]))
        for n in range(0, 800, 5)
    }
    texts = {
        n: make_document(rng, rng.choice([1, 5, 30, 200]), toxic_sentences.get(n))
        for n in range(800)
    }
    labels = [(n, int((n in toxic_sentences) != (n == 1))) for n in texts] + [
        (0, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (5_000, 1),
    ]
    docs = make_documents_df(
        spark, [*texts.items(), *make_edge_case_rows(rng)[0]]
    ).withColumn("toxic", lit("mine"))
    return toxicity.fit(
        docs,
        spark.createDataFrame([*labels, (900, 0), (901, 0)], "doc_id long, toxic int"),
    )


def test_sentences_and_features_match_regex_reference():
    texts = [
        "",
        "...",
        "One. Two!\nthree?four 3.5 é",
        "\n\n a\n",
        "Same same SAME. longword longwords",
        "end.",
    ]
    actual = toxicity.Sentences.of(
        Texts.of(pa.array([text.encode() for text in texts])), SpanHasher()
    )
    segments = [
        (row, segment)
        for row, text in enumerate(texts)
        for segment in re.split(r"[.!?]\s|\n", text)
    ]
    expected = [
        (row, match[0])
        for row, segment in segments
        if (match := re.search(r"\w(.*\w)?", segment))
    ]
    assert [
        (row, texts[row].encode()[a:b].decode()) for row, a, b in zip(*actual[:3])
    ] == expected
    for index, (_, text) in enumerate(expected):
        words = set(re.findall(r"\w+", text.lower()))
        stems = {
            word[:size]
            for word in words
            for size in toxicity.STEM_BYTES
            if len(word) >= size
        }
        assert np.count_nonzero(actual.owner == index) == len(words) + len(stems)


def test_loss_matches_noisy_or_and_gradient_matches_finite_differences():
    bags = [[[0], [0, 1], []], [[], []], [], [[1]]]
    labels = np.array([True, False, True, False])
    params = np.array([-2.0, -0.5, -3.0, 1.5, 0.7])

    def reference_loss(theta: np.ndarray) -> float:
        loss = PRIOR_STRENGTH * ((theta[:3] - PRIOR_TERMS) ** 2).sum() / 2
        for bag, label in zip(bags, labels):
            logits = [
                theta[2],
                *(
                    theta[0] + theta[1] * math.log(len(bag)) + theta[3:][features].sum()
                    for features in bag
                ),
            ]
            clean_prob = math.prod(1 - 1 / (1 + math.exp(-logit)) for logit in logits)
            loss -= math.log(1 - clean_prob if label else clean_prob)
        return loss

    sparse_bags = Bags(
        *map(np.array, ([3, 2, 0, 1], [0, 0, 3], [0, 1, 1, 2], [0, 0, 1, 1]))
    )
    loss, gradient = loss_and_gradient(sparse_bags, labels, params)
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert loss == pytest.approx(reference_loss(params)) and gradient == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_model_trained_on_document_labels_locates_toxic_sentence_at_any_text_length(
    spark, model
):
    rng = random.Random(1)
    toxic_sentences = {
        n: make_sentence(rng, rng.choice(INSULTS).upper() + "ish")
        for n in range(0, 60, 2)
    }
    texts = {
        n: make_document(rng, [0, 10, 3_000][n // 2 % 3], toxic_sentences.get(n))
        for n in range(60)
    }
    predictions = collect_by_id(
        toxicity.predict_toxicity(make_documents_df(spark, texts), model)
    )
    assert {
        n: get_offending_spans(texts[n], row)
        for n, row in predictions.items()
        if row.predicted
    } == {n: [sentence] for n, sentence in toxic_sentences.items()}
    assert not any(row.offending for row in predictions.values() if not row.predicted)


def test_score_is_noisy_or_of_sentences_and_all_ties_are_flagged(spark):
    uniform_model = toxicity.ToxicityModel(
        np.empty(0, np.int64), np.empty(0), math.log(1 / 3), 0.0, math.log(1 / 9)
    )
    row = toxicity.predict_toxicity(
        make_documents_df(spark, {1: "a. b. c."}), uniform_model
    ).first()
    assert row.score == pytest.approx(1 - 0.9 * 0.75**3) and get_offending_spans(
        "a. b. c.", row
    ) == ["a", "b", "c"]


def test_edge_case_rows_conflicting_columns_and_empty_labels(spark, model):
    rows = make_edge_case_rows(random.Random(2))[0]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("score", "predicted", "fields")}
    )
    predictions = toxicity.predict_toxicity(docs, model).collect()
    assert [(row.doc_id, row.predicted, row.fields) for row in predictions] == [
        (doc_id, 0, "mine") for doc_id, _ in rows
    ]
    assert all(
        0 < row.score < 0.05 and row.n_sentences == 0
        for row in predictions
        if not (row.text or "").strip()
    )
    assert toxicity.predict_toxicity(docs.limit(0), model).count() == 0
    untrained_model = toxicity.fit(
        docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert (
        toxicity.predict_toxicity(docs, untrained_model).filter("predicted = 1").count()
        == 0
    )


def test_held_out_accuracy_and_no_label_leakage(spark, sample_root, tmp_path):
    data_dir = str(sample_root / "sf0.1")
    predictions = collect_by_id(queries.toxicity_scores(spark, data_dir))
    labels = collect_by_id(read_input(spark, data_dir, "labels"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        (label.toxic, predictions[doc_id].predicted)
        for doc_id, label in labels.items()
        if predictions[doc_id].held_out
    ]
    recall, false_positive_rate = (
        np.mean([predicted for toxic, predicted in held_out if toxic == true_class])
        for true_class in (1, 0)
    )
    assert recall > 0.85 and false_positive_rate < 0.02

    flipped_labels = [
        (doc_id, label.toxic ^ predictions[doc_id].held_out)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert collect_by_id(queries.toxicity_scores(spark, str(tmp_path))) == predictions
