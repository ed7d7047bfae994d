"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full
output of the previous stage. All stages except the last return the same columns as `docs`. Usage:

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tierline.llm import mixing, packing, passages, queries, simhash, tokens
from tierline.llm.corpus import materialize
from tierline.sources.tables import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as low quality or toxic.

    Each row is scored independently on its full text, so duplicate rows and null ids are retained. Null and blank
    texts are dropped. Other columns pass through regardless of name. Empty input returns an empty DataFrame.
    """
    graded_df = queries.grade_documents(
        _wrap_in_struct(docs), read_input(spark, sf_dir, "labels")
    )
    return graded_df.filter("keep").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked when their SimHashes (4-word shingles over the full text) are within Hamming distance 4.
    Null and blank texts form one cluster. Rows with a null id are dropped, and for duplicate ids the text that
    sorts last is kept. Other columns pass through regardless of name. Empty input returns an empty DataFrame.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4).select(
        *_quote_column_names(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate passages found in a document with a smaller id, and drop documents left empty.

    The full text is searched; null, blank and short texts are unchanged. Null and duplicate ids are handled as in
    `drop_near_copies`. `n_chars` is recomputed and other columns pass through. Empty input returns an empty DataFrame.
    """
    cleaned_df = passages.remove_repeated_passages(_wrap_in_struct(docs))
    cleaned_df = cleaned_df.filter(
        (col("n_removed_words") == 0) | col("text").rlike(r"\S")
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed_words") > 0, length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic distributions, weighted by estimated tokens.

    Tokens are estimated from the full text, with null treated as empty. A null source or language keeps its original
    share. Rows with the same id, or a null id, use the same random draw. Other columns pass through regardless of
    name. Empty input returns an empty DataFrame.
    """
    features_df = queries.add_mix_features(
        _wrap_in_struct(docs, "source", "lang"), mixing.estimate_tokens(col("text"))
    )
    return queries.sample_to_target_mix(features_df).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its token `ids`, an `offset` in a 2,048-token sequence.

    Long texts are split into pieces; a null or empty text yields only the EOS token. Null and duplicate ids are
    handled as in `drop_near_copies`. `doc_id` is the only input column returned. Empty input returns an empty
    DataFrame.
    """
    return packing.pack_pieces(tokens.tokenize_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Nest each row in a `document` struct so that columns added by an operator cannot overwrite input columns."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("document"))


def _quote_column_names(docs: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in docs.columns]


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    packing.assemble_sequences(run_pipeline(spark, args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
