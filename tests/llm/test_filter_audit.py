import random
import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import random_text
from tierline.llm import queries
from tierline.llm.filter_audit import audit_filters, with_duplicate_flag

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def get_failed_filters(doc: dict, docs: list[dict]) -> set[str]:
    text = doc["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    comparable_docs = (
        other for other in docs if None not in (other["doc_id"], doc["doc_id"])
    )
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            other["doc_id"] < doc["doc_id"] and (other["text"] or "") == text
            for other in comparable_docs
        ),
    }
    return {name for name, failed in failure_flags.items() if failed}


def brute_force_audit(docs: list[dict], labels: list[dict]) -> list[tuple]:
    quality_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[name] == 1} - {None}
        for name in ("quality", "toxic")
    )
    rows = []
    for source in {doc["source"] or "" for doc in docs}:
        source_docs = [
            (doc["doc_id"], get_failed_filters(doc, docs))
            for doc in docs
            if (doc["source"] or "") == source
        ]
        steps, total_removed = [], Counter()
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                n_redundant = sum(
                    name in failures for _, failures in source_docs
                ) - len(removed)
                n_exclusive = sum(failures == {name} for _, failures in source_docs)
                removed_by_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        name,
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_exclusive,
                        *removed_by_label,
                    )
                )
                total_removed[name] += len(removed)
        rows += [(*row, total_removed[name]) for name, *row in steps]
    return sorted(rows)


def assert_matches_brute_force(spark, data_dir) -> None:
    docs, labels = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    result_df = queries.filter_interactions(spark, str(data_dir))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert sorted(map(tuple, result_df.collect())) == brute_force_audit(docs, labels)


def test_audit_matches_brute_force_on_sample_data(spark, sample_root):
    assert_matches_brute_force(spark, sample_root / "sf0.01")


def test_audit_matches_brute_force_on_edge_cases_and_exact_thresholds(spark, tmp_path):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(200)]
    texts = [
        None,
        "",
        " \t\x0b",
        "a b c",
        random_text(rng, 80_000),
        "A" + "é" * 49,
        "AA" + "😀" * 97,
        "a A a A",
        "5 %",
    ]
    texts += [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words[:100] * 2,
            unique_words[:100] * 2 + ["w0"],
        )
    ]
    rows = [
        (doc_id, text, rng.choice(["a", "", None]))
        for doc_id, text in enumerate(texts + texts[5:])
    ]
    rows += [
        rows[9],
        rows[9],
        (None, texts[9], "b"),
        (None, "only here", "b"),
        (-1, texts[10], "b"),
    ]
    conflicting_columns = {
        name: lit("mine")
        for name in ("part", "digest", "is_copy", "good", "n_words", "key")
    }
    spark.createDataFrame(rows, DOCUMENTS).withColumns(
        conflicting_columns
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id in [*range(18), 3, 9, None, 99]
    ]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert_matches_brute_force(spark, tmp_path)


def test_shapley_values_split_each_row_across_failed_filters(spark):
    id_col = col("id")
    filters = {
        "2": id_col % 2 == 0,
        "3": id_col % 3 == 0,
        "n": lit(None).cast("boolean"),
    }
    rows = (
        audit_filters(spark.range(60), filters, lit(None).cast("string"))
        .filter("step = 1")
        .collect()
    )
    assert {(row.part, row.filter_order[0], row.shapley / 6) for row in rows} == {
        (None, "2", 25),
        (None, "3", 15),
        (None, "n", 0),
    }


def test_duplicate_flag_preserves_columns_and_audit_handles_empty_or_invalid_input(
    spark,
):
    df = (
        spark.range(3)
        .toDF("doc_id")
        .withColumns(dict.fromkeys(("digest", "first", "key"), lit("x")))
    )
    assert sorted(map(tuple, with_duplicate_flag(df).collect())) == [
        (n, "x", "x", "x", n > 0) for n in range(3)
    ]
    assert audit_filters(df.limit(0), {"A": lit(True)}, col("key")).count() == 0
    with pytest.raises(ValueError):
        audit_filters(df, {"too long": lit(True)}, col("key"))
