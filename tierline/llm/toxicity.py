"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence gets a logistic score from its hashed words and stems, and a noisy-or combines a document's
scores. Labels are document-level only. Training lowers the score of every sentence in a clean document, but needs
only one high-scoring sentence in a toxic document, so the model also learns which sentences are toxic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, desc, log, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tierline.llm.arrays import (
    CASE_FOLD_TABLE,
    IS_WHITESPACE,
    SpanHasher,
    Texts,
    sizes_to_offsets,
    sizes_to_group_ids,
    release_memory,
    mark_run_starts,
    get_run_extents,
    flatten_struct_lists,
)
from tierline.llm.corpus import (
    select_id_and_bytes,
    prevent_reevaluation,
    deduplicate_by_id,
    materialize,
    text_to_bytes,
    expand_struct,
)
from tierline.llm.noisy_or import Bags, fit_noisy_or, sigmoid, softplus
from tierline.runtime import staging_folder

FEATURE_HASH_BITS = 24

# Word prefixes of these lengths are also features, so weights generalize to a word's other forms.
STEM_BYTES = (4, 5, 6, 7, 8)

IS_LETTER = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
NEWLINE = 0x0A

# Feature selection counts a feature once per document of up to this many sentences, and by density in longer ones.
SCREENING_SENTENCES = 20
MIN_TOXIC_DOCUMENTS = 2
MIN_LIFT = 2.0

# A sentence as a half-open byte range.
SENTENCE_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
PREDICTION_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("n_sentences", pa.int64()),
        ("offending", pa.list_(SENTENCE_TYPE)),
    ]
)


class Sentences(NamedTuple):
    """Sentence byte ranges by `row`, and their sparse features as (sentence index `owner`, hash bucket `slot`) pairs.

    A sentence ends at a line break, or at `.`, `!` or `?` before whitespace. It spans its first word to its last.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    slot: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, hasher: SpanHasher, feature_mask: np.ndarray | None = None
    ) -> "Sentences":
        """Split texts into sentences and hash their features, keeping only the slots in `feature_mask` if given."""
        data, offsets = texts.terminated()
        word_boundaries = np.flatnonzero(np.diff(IS_LETTER.take(data), prepend=False))
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        terminators = np.flatnonzero(IS_SENTENCE_END.take(data))
        breaks = np.concatenate(
            [
                terminators[IS_WHITESPACE[data[terminators + 1]]],
                np.flatnonzero(data == NEWLINE),
                offsets,
            ]
        )
        is_sentence_start = np.zeros(len(starts) + 1, bool)
        is_sentence_start[np.searchsorted(starts, breaks)] = True
        first_words, word_counts = get_run_extents(is_sentence_start[:-1])
        row = np.searchsorted(offsets, starts[first_words], "right") - 1

        stem_word_indices = [
            np.flatnonzero(ends - starts >= size) for size in STEM_BYTES
        ]
        word_indices = np.concatenate([np.arange(len(starts)), *stem_word_indices])
        lengths = np.append(
            ends - starts, np.repeat(STEM_BYTES, list(map(len, stem_word_indices)))
        )
        hashes = hasher.spans(
            CASE_FOLD_TABLE.take(data),
            starts[word_indices],
            starts[word_indices] + lengths,
        )
        # Hash a whole word to a different slot than a stem with the same spelling.
        hashes[: len(starts)] >>= FEATURE_HASH_BITS
        slot = (hashes & (1 << FEATURE_HASH_BITS) - 1).view(np.int64)
        selected = (
            slice(None)
            if feature_mask is None
            else np.flatnonzero(feature_mask.take(slot))
        )
        features = np.sort(
            sizes_to_group_ids(word_counts)[word_indices[selected]] << FEATURE_HASH_BITS
            | slot[selected]
        )
        features = np.divmod(
            features[mark_run_starts(features)], 1 << FEATURE_HASH_BITS
        )
        return cls(
            row,
            starts[first_words] - offsets[row],
            ends[first_words + word_counts - 1] - offsets[row],
            *features,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's logit is the sum of `bias`, its features' `weights` (aligned with the sorted `slots`), and `size_weight`
    times the log of the document's sentence count. The last term keeps many low sentence probabilities from adding up.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    size_weight: float
    leak_logit: float

    def verdict(self, text: Column, threshold: float) -> Column:
        """Score a non-null binary text column, returning a `PREDICTION_TYPE` struct."""

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = SpanHasher()
            feature_mask = _build_feature_mask(self.slots)
            for texts in batches:
                chunks = (chunk for _, chunk in Texts.of(texts).slices())
                predictions = [
                    self._judge(
                        Sentences.of(chunk, hasher, feature_mask), chunk.size, threshold
                    )
                    for chunk in chunks
                ]
                yield pa.concat_arrays([pa.array([], PREDICTION_TYPE), *predictions])
            release_memory()

        return prevent_reevaluation(
            arrow_udf(predict_batches, from_arrow_type(PREDICTION_TYPE))
        )(text)

    def _judge(self, sentences: Sentences, num_docs: int, threshold: float) -> pa.Array:
        row = sentences.row
        sentence_counts = np.bincount(sentences.row, minlength=num_docs)
        weight_sums = np.bincount(
            sentences.owner,
            self.weights[np.searchsorted(self.slots, sentences.slot)],
            len(row),
        )
        logits = (
            self.bias + self.size_weight * np.log(sentence_counts[row]) + weight_sums
        )
        doc_scores = -np.expm1(
            -softplus(self.leak_logit) - np.bincount(row, softplus(logits), num_docs)
        )

        # P(sentence is toxic | document is toxic) is the sentence score divided by the document score.
        sentence_scores = sigmoid(logits)
        max_scores = np.zeros(num_docs)
        np.maximum.at(max_scores, row, sentence_scores)
        is_offending = (doc_scores[row] >= threshold) & (
            sentence_scores >= np.minimum(max_scores, doc_scores / 2)[row]
        )
        fields = [
            values[is_offending]
            for values in (sentences.start, sentences.end, sentence_scores)
        ]
        spans = pa.StructArray.from_arrays(fields, SENTENCE_TYPE.names)
        offsets = pa.array(
            sizes_to_offsets(np.bincount(row[is_offending], minlength=num_docs)),
            pa.int32(),
        )
        return pa.StructArray.from_arrays(
            [doc_scores, sentence_counts, pa.ListArray.from_arrays(offsets, spans)],
            PREDICTION_TYPE.names,
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_features: int = 2_000,
    sparsity: float = 3.0,
) -> ToxicityModel:
    """Train on the full text of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_rows` labelled documents are sampled by id hash. Spark selects the `max_features` words and
    stems most associated with toxic documents, and only those features are collected to the driver.
    `sparsity` is the regularization penalty on features, relative to the summed log loss.

    Other label values are ignored, and conflicting labels resolve to toxic. Documents are deduplicated with
    `deduplicate_by_id`, and feature ties are broken by slot. Without labels or documents, every text gets a low score.
    """
    texts = select_id_and_bytes(deduplicate_by_id(docs))
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    with staging_folder(docs.sparkSession, "toxicity") as staging_dir:
        sample = materialize(
            texts.join(broadcast(sampled_labels), "doc_id"), f"{staging_dir}/sample"
        )
        slots = _select_features(sample, max_features, f"{staging_dir}/features")
        bag_schema = "doc_id long, toxic boolean, size long, features array<struct<sentence: long, feature: long>>"
        examples = materialize(
            sample.mapInArrow(
                lambda batches: _build_sentence_bags(batches, slots), bag_schema
            ),
            f"{staging_dir}/bags",
        )
        examples = examples.toArrow().sort_by("doc_id")

    offsets, fields = flatten_struct_lists(examples["features"].combine_chunks())
    bag_ids = sizes_to_group_ids(np.diff(offsets))
    is_sentence_start = mark_run_starts(bag_ids, fields["sentence"].to_numpy())
    bags = Bags(
        examples["size"].to_numpy(),
        bag_ids[is_sentence_start],
        np.cumsum(is_sentence_start) - 1,
        fields["feature"].to_numpy(),
    )
    base_params, weights = np.split(
        fit_noisy_or(bags, examples["toxic"].to_numpy(), len(slots), sparsity), [3]
    )
    return ToxicityModel(
        slots[weights > 0], weights[weights > 0], *base_params.tolist()
    )


def predict_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add each full text's `score` (0 to 1), `predicted` (1 if `score >= threshold`), `n_sentences` and `offending`.

    For documents predicted toxic, `offending` lists the UTF-8 byte range and score of the highest-scoring
    sentence, any ties, and every other sentence that is more likely toxic than not.

    Only `text` is read, row by row, so duplicate rows and null ids are preserved, and empty input gives empty output.
    Null or blank text has no sentences and scores the model's leak probability. Memory use is proportional to text
    length. Existing columns with the output names are replaced.
    """
    scored = expand_struct(docs, model.verdict(text_to_bytes(), threshold))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_feature_mask(slots: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << FEATURE_HASH_BITS, bool)
    mask[slots] = True
    return mask


def _select_features(
    sample: DataFrame, max_features: int, staging_dir: str
) -> np.ndarray:
    """Select the slots whose toxic rate most significantly exceeds the base rate, by binomial likelihood ratio."""
    base_rate = sample.agg(avg(col("toxic").cast("double"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    partial_counts = sample.mapInArrow(
        _count_features, "slot long, toxic double, clean double, toxic_documents long"
    )
    totals = partial_counts.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    toxic = F.round("toxic", 6)
    clean = F.round("clean", 6) + 1e-9
    is_candidate = (toxic / base_rate > MIN_LIFT * clean / (1 - base_rate)) & (
        col("toxic_documents") >= MIN_TOXIC_DOCUMENTS
    )
    log_likelihood_ratio = toxic * log(
        toxic / (toxic + clean) / base_rate
    ) + clean * log(clean / (toxic + clean) / (1 - base_rate))
    top_features = materialize(
        totals.where(is_candidate)
        .orderBy(desc(log_likelihood_ratio), "slot")
        .limit(max_features)
        .select("slot"),
        staging_dir,
    )
    return np.sort(top_features.toArrow()["slot"].to_numpy())


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        slots, weights, is_toxic = [], [], []
        for rows, texts in Texts.of(batch["text"]).slices():
            sentences = Sentences.of(texts, hasher)
            row_slot_keys, counts = np.unique(
                sentences.row[sentences.owner] << FEATURE_HASH_BITS | sentences.slot,
                return_counts=True,
            )
            row, slot = np.divmod(row_slot_keys, 1 << FEATURE_HASH_BITS)
            slots.append(slot)
            weights.append(
                np.minimum(
                    counts * SCREENING_SENTENCES / np.bincount(sentences.row)[row], 1
                )
            )
            is_toxic.append(batch["toxic"][rows].to_numpy(zero_copy_only=False)[row])
        (slots, slot_indices), weights = np.unique(
            np.concatenate(slots), return_inverse=True
        ), np.concatenate(weights)
        is_toxic = np.concatenate(is_toxic)
        class_totals = (
            np.bincount(slot_indices, weights * class_mask, len(slots)).astype(
                np.float64
            )
            for class_mask in (is_toxic, ~is_toxic)
        )
        toxic_doc_counts = np.bincount(slot_indices[is_toxic], minlength=len(slots))
        yield pa.record_batch(
            [slots, *class_totals, toxic_doc_counts],
            ["slot", "toxic", "clean", "toxic_documents"],
        )
    release_memory()


def _build_sentence_bags(
    batches: Iterable[pa.RecordBatch], slots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    feature_mask = _build_feature_mask(slots)
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).slices():
            sentences = Sentences.of(texts, hasher, feature_mask)
            entries = [sentences.owner, np.searchsorted(slots, sentences.slot)]
            offsets = pa.array(
                sizes_to_offsets(
                    np.bincount(sentences.row[sentences.owner], minlength=texts.size)
                ),
                pa.int32(),
            )
            features = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(entries, ["sentence", "feature"])
            )
            doc_labels = batch[rows].select(["doc_id", "toxic"])
            sentence_counts = pa.array(np.bincount(sentences.row, minlength=texts.size))
            yield doc_labels.append_column("size", sentence_counts).append_column(
                "features", features
            )
