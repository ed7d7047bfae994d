import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import make_edge_case_rows, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "keep",
    "topic",
    "document",
    "n_removed_words",
    "fingerprint",
    "offset",
)


def write_tables(spark, data_dir, rows, labels) -> str:
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    passage = random_text(rng, 70)
    texts = {doc_id: random_text(rng, 150) for doc_id in range(200)}
    # Synthetic low-quality documents: uppercase text with exclamation marks between words.
    junk = {
        doc_id: random_text(rng, 90).replace(" ", "!! ").upper()
        for doc_id in range(200, 240)
    }
    texts |= junk | {
        300: texts[1],
        301: f"{texts[2]} {passage}",
        302: f"{random_text(rng, 200)} {passage}",
        303: texts[3][:600],
    }
    pairs = [*texts.items(), *make_edge_case_rows(rng)[0]]
    rows = [
        (
            doc_id,
            text,
            rng.choice(["en", "fr", None]),
            rng.choice(["a", "a", "b", None]),
            len(text or ""),
        )
        for doc_id, text in pairs
    ]
    labels = [(doc_id, int(doc_id not in junk), 0) for doc_id in range(100, 230)] + [
        (None, 0, 0),
        (1, None, None),
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    docs, results = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        results.append({row.doc_id: row for row in docs.collect()})
    filtered, near_deduped, substring_deduped, mixed, packed = results

    assert set(range(200)) <= filtered.keys() and not filtered.keys() & {
        *junk,
        900,
        901,
        902,
    }
    assert {300, None} <= filtered.keys() - near_deduped.keys() and set(
        range(200)
    ) <= near_deduped.keys()
    assert (
        passage in near_deduped[302].text
        and passage not in substring_deduped[302].text
        and substring_deduped[302].n_chars == len(substring_deduped[302].text)
    )
    assert all(
        substring_deduped[doc_id] == near_deduped[doc_id] for doc_id in range(200)
    )
    assert 0 < len(mixed) < len(substring_deduped) and all(
        row == substring_deduped[doc_id] for doc_id, row in mixed.items()
    )
    assert all(
        row[name] == "mine" for row in mixed.values() for name in CONFLICTING_COLUMNS
    )
    assert packed.keys() == mixed.keys()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", [903, 904, 904, 905, 905, 905, 906, None]),
        ("simhash_near_dedup", [900, 903, 904, 905, 906]),
        ("substring_dedup", [900, 901, 902, 903, 904, 905, 906]),
        ("source_mixing", None),
        ("best_fit_packing", [900, 901, 902, 903, 904, 905, 906]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    pairs = [*make_edge_case_rows(random.Random(1))[0], (905, "zzz sorts last")]
    rows = [(doc_id, text, None, None, None) for doc_id, text in pairs]
    data_dir = write_tables(spark, tmp_path, rows, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "best_fit_packing":
        actual = result.filter("piece = 0").collect()
    else:
        actual = result.collect()
        assert result.dtypes == docs.dtypes and all(
            row[:5] in rows and set(row[5:]) == {"mine"} for row in actual
        )
    output_ids = [row.doc_id for row in actual]
    # Sampling keeps or drops all rows with the same doc_id together.
    assert Counter(output_ids) == Counter(
        expected or [doc_id for doc_id, _ in pairs if doc_id in output_ids]
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_tables(spark, tmp_path, rows, [])
        ).count()
        == 0
    )
