"""Table-level queries that run the operators with production parameters. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from tierline.llm import (
    chat,
    filter_audit,
    mixing,
    packing,
    passages,
    quality,
    simhash,
    suffix_dedup,
    tokens,
    toxicity,
    url_filter,
    vector_search,
    whitening,
)
from tierline.llm.corpus import materialize
from tierline.llm.mixing import Margin
from tierline.llm.url_filter import UrlRule
from tierline.sources.tables import read_input

QUERY_STRIDE = 50

# Quality grades in ascending order: junk, toxic prose, clean prose. Only clean prose is kept.
JUNK, TOXIC, CLEAN = range(3)

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Sample half the tokens, split evenly across sources, slightly upweighting rare languages and topics.
MIX_MARGINS = (
    Margin("source", smoothing=0.0),
    Margin("lang", smoothing=0.8),
    Margin("topic", smoothing=0.9),
)
MIX_TOKEN_SHARE = 0.5

# One fold is held out when training the toxicity model.
NUM_FOLDS = 5

# Embeddings are converted to fixed point and shifted by a large offset before whitening.
WHITENING_SCALE = 1024
WHITENING_ORIGIN = 100_000
WHITENED_COMPONENTS = 8


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector, ranked by fixed-point inner product."""
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.to_fixed_point("embedding").alias("vector")
    )
    return vector_search.search_top_k(
        vector_search.build_va_file(vectors),
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0),
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id WHERE asked.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the roles in each conversation and render it for training."""
    return chat.format_chats(read_input(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning each piece's position and token id checksum."""
    pieces = tokens.tokenize_documents(read_input(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are near duplicates of earlier ones, and report the removed spans per document."""
    return passages.remove_repeated_passages(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_input(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes, returning per-document counts and a digest of the remaining text."""
    deduped = suffix_dedup.remove_duplicate_substrings(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    span_count = size("removed_spans").cast("long")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count.alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean prose, and `keep` flag."""
    graded = grade_documents(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules and host reputations fitted on all pages."""
    pages = read_input(spark, data_dir, "pages")
    reputations = url_filter.fit_reputations(
        pages.select("url", url_filter.is_low_quality(col("html")).alias("bad"))
    )
    return url_filter.classify_urls(
        pages.select("page_id", "url"), reputations, URL_RULES
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to the target mix by estimated token count, returning each with its sampling probability."""
    docs = add_mix_features(
        read_input(spark, data_dir, "documents"), mixing.estimate_tokens(col("text"))
    )
    sampled = sample_to_target_mix(
        materialize(docs.select("doc_id", "source", "lang", "topic", "n_tokens"))
    )
    return sampled.drop("keep")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. `held_out` rows are excluded from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = toxicity.fit(docs, read_input(spark, data_dir, "labels").filter(~held_out))
    predictions = toxicity.predict_toxicity(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_sentences",
        "offending",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents five filters remove per source, filter order and step, and how many are good or toxic.

    The filters reject text that is short (A), repetitive (B), heavily capitalized (C), has symbols (D) or is a duplicate (E).
    """
    metrics = filter_audit.compute_text_metrics(col("text"))
    docs = (
        read_input(spark, data_dir, "documents")
        .withColumns(metrics)
        .select("doc_id", "source", *metrics)
    )
    labels = read_input(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.max(col("quality") == 1).alias("good"),
        F.max(col("toxic") == 1).alias("toxic"),
    )
    filters = {
        "A": col("n_words") < 200,
        "B": 100 * col("n_distinct_words") < 50 * col("n_words"),
        "C": 100 * col("n_capitals") > 2 * col("n_chars"),
        "D": col("has_symbols"),
        "E": col("is_copy"),
    }
    labelled = filter_audit.with_duplicate_flag(materialize(docs)).join(
        labels, "doc_id", "left"
    )
    loss_conditions = {"good_lost": col("good"), "toxic_lost": col("toxic")}
    return filter_audit.audit_filters(
        labelled, filters, coalesce("source", lit("")), loss_conditions
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), kinds AS (
    SELECT *, count(*) AS docs FROM judged GROUP BY part, quality, toxic, fails
), walked AS (
    SELECT *, filter_order[step] AS letter,
        least(6, list_min(list_transform(regexp_extract_all(fails, '.'), lambda f: strpos(filter_order, f)))) AS gone
    FROM kinds, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
        sum(if(gone > step, docs, 0))::BIGINT AS kept,
        sum(if(gone = step, docs, 0))::BIGINT AS removed,
        sum(if(gone < step AND contains(fails, letter), docs, 0))::BIGINT AS redundant,
        sum(if(fails = letter, docs, 0))::BIGINT AS unique_fails,
        sum(if(gone = step AND quality = 1, docs, 0))::BIGINT AS good_lost,
        sum(if(gone = step AND toxic = 1, docs, 0))::BIGINT AS toxic_lost
    FROM walked GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each finite embedding on the top eight principal components, and include fit diagnostics."""
    vector = transform(
        vector_search.to_fixed_point("embedding", WHITENING_SCALE),
        lambda x: x + WHITENING_ORIGIN,
    )
    vectors = read_input(spark, data_dir, "embeddings").filter(
        vector_search.is_finite("embedding")
    )
    vectors = vectors.select("vec_id", vector.alias("vector"))
    model = whitening.fit(vectors, WHITENED_COMPONENTS)
    output_cols = model.deviation(col("vector")).alias("deviation"), model.whitened(
        col("vector")
    ).alias("whitened")
    whitened = materialize(vectors.select("vec_id", *output_cols))
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained).cast("array<double>")[col("index")].alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade all documents with a model trained on the subset that has `quality` and `toxic` labels."""
    prose_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    ratings = labels.select(
        "doc_id",
        when(col("quality") == 0, JUNK)
        .when(col("quality") == 1, prose_grade)
        .alias("grade"),
    )
    return quality.grade(
        docs, quality.fit(docs, ratings, grades=CLEAN + 1), min_grade=CLEAN
    )


def add_mix_features(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """Add `n_tokens` and a keyword-based `topic` column."""
    return docs.withColumns(
        {"n_tokens": n_tokens, "topic": mixing.classify_topic(col("text"))}
    )


def sample_to_target_mix(docs: DataFrame) -> DataFrame:
    """Sample documents to the target mix."""
    return mixing.sample_mixture(docs, MIX_MARGINS, MIX_TOKEN_SHARE).filter("keep")
