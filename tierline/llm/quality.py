"""Text quality classifier using ordinal cumulative-link regression on hashed features.

A single weight vector gives each text a score `s`, and ordered thresholds divide the scale into grades:
P(grade >= k) = sigmoid(s - threshold[k]). All grades therefore share the same feature weights, and the
tail probabilities are monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    struct,
    when,
    xxhash64,
)

from tierline.llm.arrays import (
    CASE_FOLD_TABLE,
    IS_WHITESPACE,
    SpanHasher,
    Texts,
    sizes_to_offsets,
    sizes_to_group_ids,
    mark_run_starts,
    get_run_extents,
    flatten_struct_lists,
)
from tierline.llm.corpus import (
    select_id_and_bytes,
    prevent_reevaluation,
    deduplicate_by_id,
    text_to_bytes,
    expand_struct,
)
from tierline.llm.cumulative_link import Features, fit_cumulative_link

NUM_WORD_FEATURES = 1 << 20
NUM_SHAPE_FEATURES = 1 << 12

# Longer words also emit prefixes of these lengths as stems, so learned weights generalize to other word forms.
STEM_BYTES = (4, 5, 6, 7)

# A word's feature value is its count per 150 words, clipped. Adding 50 words to each text's length smooths short texts.
DENSITY_WORDS, PADDING_WORDS = 150, 50
LEAST_DENSITY, MOST_DENSITY = 0.2, 2.0

BLANK, LETTER, SYMBOL = range(3)
CHAR_CLASSES = np.array(
    [
        (
            BLANK
            if IS_WHITESPACE[b]
            else LETTER if b > 0x7F or chr(b).isalnum() else SYMBOL
        )
        for b in range(256)
    ],
    np.uint8,
)
IS_UPPERCASE = CASE_FOLD_TABLE > np.where(IS_WHITESPACE, 255, np.arange(256))
CAPITALS, ECHO = range(2)


@dataclass(frozen=True)
class OrdinalModel:
    """A sparse model: `weights` for the active feature indices (`slots`), and a threshold per grade above the lowest."""

    slots: np.ndarray
    weights: np.ndarray
    thresholds: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the latent score of `text`, which must be a non-null binary column."""
        slots, weights = self.slots, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            dense_weights = np.zeros(NUM_WORD_FEATURES + NUM_SHAPE_FEATURES)
            hasher = SpanHasher()
            scores = np.zeros(len(texts))
            dense_weights[slots] = weights
            feature_mask = dense_weights != 0
            for rows, chunk in Texts.of(texts).slices():
                features = extract_hashed_features(chunk, hasher, feature_mask)
                scores[rows] = np.bincount(
                    features.row,
                    dense_weights[features.slot] * features.value,
                    chunk.size,
                )
            return pa.array(scores)

        return prevent_reevaluation(arrow_udf(score_batch, "double"))(text)


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_rows: int = 5_000,
    l1_penalty: float = 1.0,
) -> OrdinalModel:
    """Fit the model to `ratings` (`doc_id`, `grade`), with grades from 0 to `grades - 1`.

    Trains on at most `max_rows` rated documents, sampled by a hash of their ids. Null or out-of-range
    ratings are ignored, and a document with multiple ratings uses its lowest grade. `l1_penalty` is
    added to the summed log loss as the L1 term's weight. With no ratings, every text gets the top grade.
    """
    if grades < 2:
        raise ValueError("An ordinal scale needs at least two grades")
    texts = select_id_and_bytes(deduplicate_by_id(docs))
    labels = (
        ratings.filter(col("grade").between(0, grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
    )
    sample = (
        labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    features_udf = arrow_udf(
        _extract_feature_lists, "array<struct<slot: int, value: float>>"
    )
    examples = texts.join(broadcast(sample), "doc_id").select(
        "doc_id", "grade", features_udf("text").alias("features")
    )
    examples = examples.toArrow().sort_by("doc_id")

    offsets, fields = flatten_struct_lists(examples["features"].combine_chunks())
    features = Features(
        sizes_to_group_ids(np.diff(offsets)),
        fields["slot"].to_numpy(),
        fields["value"].to_numpy(),
    )
    slots, weights, thresholds = fit_cumulative_link(
        features, examples["grade"].to_numpy(), grades, l1_penalty
    )
    return OrdinalModel(slots, weights, tuple(thresholds.tolist()))


def grade(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of reaching `min_grade`) and `keep` to every row.

    Existing columns with those names are overwritten. Each row is scored independently on its full `text`,
    so duplicate rows and null ids are preserved. Null or blank text gets grade 0 with probability 1.
    Memory use is proportional to text length. Empty input gives an empty result.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be between 1 and {len(model.thresholds)}")
    scored_docs = docs.withColumn("expected_grade", model.score(text_to_bytes()))
    has_words = coalesce(col("text").rlike(r"\S"), lit(False))
    tail_probs = [
        when(has_words, 1 / (1 + exp(threshold - col("expected_grade")))).otherwise(0.0)
        for threshold in model.thresholds
    ]
    tail_prob = tail_probs[min_grade - 1]
    prediction = struct(
        sum(tail_probs).alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        (tail_prob >= min_probability).alias("keep"),
    )
    return expand_struct(scored_docs, prediction)


def extract_hashed_features(
    texts: Texts, hasher: SpanHasher, feature_mask: np.ndarray | None = None
) -> Features:
    """Extract word and stem densities, and the rates of symbol runs, uppercase words and consecutive repeated words.

    Uses density rather than presence, since a long text contains almost any stem by chance. A word's value
    has a lower bound regardless of text length. If `feature_mask` is given, only the words and stems whose
    slots it selects are included.
    """
    data, bounds = texts.terminated()
    char_classes = CHAR_CLASSES.take(data)
    starts, sizes = get_run_extents(mark_run_starts(char_classes))
    is_token = char_classes[starts] != BLANK
    starts, ends = starts[is_token], (starts + sizes)[is_token]
    row = sizes_to_group_ids(np.diff(np.searchsorted(starts, bounds)))
    is_word = char_classes[starts] == LETTER
    words_by_stem_size = [
        np.flatnonzero(is_word & (ends - starts > size)) for size in STEM_BYTES
    ]
    stemmed_idx = np.concatenate(words_by_stem_size)
    stem_sizes = np.repeat(STEM_BYTES, [len(words) for words in words_by_stem_size])
    spans = np.append(starts, starts[stemmed_idx]), np.append(
        ends, starts[stemmed_idx] + stem_sizes
    )
    token_hashes, stem_hashes = np.split(
        hasher.spans(CASE_FOLD_TABLE.take(data), *spans), [len(starts)]
    )

    word_row = row[is_word]
    word_hashes = token_hashes[is_word]
    n_words = np.bincount(word_row, minlength=texts.size)
    # Offset stem hashes so that a stem and a whole word with the same spelling get different slots.
    slot = (np.append(word_hashes, stem_hashes + 1) % NUM_WORD_FEATURES).astype(
        np.int64
    )
    word_keys = np.append(word_row, row[stemmed_idx]) * NUM_WORD_FEATURES + slot
    word_keys, word_counts = np.unique(
        word_keys if feature_mask is None else word_keys[feature_mask[slot]],
        return_counts=True,
    )
    density = (
        DENSITY_WORDS
        * word_counts
        / (n_words[word_keys // NUM_WORD_FEATURES] + PADDING_WORDS)
    )
    is_uppercase_word = is_word & (ends - starts > 1) & IS_UPPERCASE[data[ends - 1]]
    shape_keys = np.concatenate(
        [
            row[~is_word] * NUM_SHAPE_FEATURES
            + 2
            + (token_hashes[~is_word] % (NUM_SHAPE_FEATURES - 2)).astype(np.int64),
            row[is_uppercase_word] * NUM_SHAPE_FEATURES + CAPITALS,
            word_row[~mark_run_starts(word_row, word_hashes)] * NUM_SHAPE_FEATURES
            + ECHO,
        ]
    )
    shape_keys, shape_counts = np.unique(shape_keys, return_counts=True)
    shape_rates = np.minimum(
        shape_counts / (n_words[shape_keys // NUM_SHAPE_FEATURES] + 10), 1
    )
    return Features(
        np.concatenate(
            [word_keys // NUM_WORD_FEATURES, shape_keys // NUM_SHAPE_FEATURES]
        ),
        np.concatenate(
            [
                word_keys % NUM_WORD_FEATURES,
                NUM_WORD_FEATURES + shape_keys % NUM_SHAPE_FEATURES,
            ]
        ),
        np.concatenate(
            [np.clip(density, LEAST_DENSITY, MOST_DENSITY), 10 * shape_rates]
        ),
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    hasher, feature_lists = SpanHasher(), []
    for _, chunk in Texts.of(texts).slices():
        row, slot, value = extract_hashed_features(chunk, hasher)
        order = np.argsort(row, kind="stable")
        entries = pa.StructArray.from_arrays(
            [slot[order].astype(np.int32), value[order].astype(np.float32)],
            ["slot", "value"],
        )
        feature_lists.append(
            pa.ListArray.from_arrays(
                pa.array(
                    sizes_to_offsets(np.bincount(row, minlength=chunk.size)), pa.int32()
                ),
                entries,
            )
        )
    return pa.concat_arrays(feature_lists)
