"""Small test corpora. All text is synthetic, generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("ba", "ko", "mi", "ru", "té", "san", "lo", "ñe", "vi", "da", "pur", "ex")


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def make_documents_df(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple]
) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(rows, "doc_id long, text string")


def make_edge_case_rows(
    rng: random.Random,
) -> tuple[list[tuple], dict[int, str | None]]:
    """Return edge-case rows and the expected text for each id after deduplication.

    The rows cover null, blank and very long texts, as well as null and duplicate ids.
    """
    duplicate_text = random_text(rng, 80)
    long_text = random_text(rng, 60_000)
    texts = {
        900: None,
        901: "",
        902: " \n\t",
        903: "one",
        904: duplicate_text,
        905: "zz " + duplicate_text,
        906: long_text,
    }
    return [
        *texts.items(),
        (904, duplicate_text),
        (905, "aa"),
        (905, None),
        (None, duplicate_text),
    ], texts


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
