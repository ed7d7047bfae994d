"""Validate the queries on the sample tables against SQL, brute-force references and held-out labels."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql
from tests.llm.corpora import collect_by_id
from tests.llm.test_mixing import compute_shares
from tests.llm.test_packing import reference_best_fit, get_tokenizer_path
from tests.llm.test_simhash import (
    close,
    reference_connected_components,
    reference_simhash,
)
from tests.llm.test_suffix_dedup import brute_force_dedup
from tierline.llm import chat, mixing, queries, tokens
from tierline.sources.tables import read_input


@pytest.fixture(scope="module")
def data_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def test_nearest_vectors(spark, data_dir):
    assert (
        assert_matches_sql(
            queries.nearest_vectors(spark, data_dir),
            data_dir,
            queries.NEAREST_VECTORS_SQL,
        )
        > 0
    )


def test_filter_interactions_match_sql_over_all_permutations(spark, data_dir):
    actual = queries.filter_interactions(spark, data_dir)
    assert (
        assert_matches_sql(actual, data_dir, queries.FILTER_INTERACTIONS_SQL) >= 120 * 5
    )


def test_formatted_chats(spark, data_dir):
    messages = defaultdict(list)
    actual = collect_by_id(queries.formatted_chats(spark, data_dir), "conv_id")
    for message in (
        pq.read_table(f"{data_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        messages[message["conv_id"]].append(message)
    assert actual.keys() == messages.keys()
    for conv_id, conversation in messages.items():
        row, roles = actual[conv_id], [
            (message["role"] or "").strip().lower() for message in conversation
        ]
        turns = re.findall(
            r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", row.text, re.DOTALL
        )
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns))
        assert (
            " ".join(text for _, text in turns).split()
            == " ".join(message["text"] or "" for message in conversation).split()
        )
        assert (
            row.repair_cost
            == chat.repair([role if role in chat.ROLES else None for role in roles])[0]
        )


def test_source_mix_shares_and_token_estimates_are_within_tolerance(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    docs = queries.add_mix_features(
        read_input(spark, data_dir, "documents"), mixing.estimate_tokens(col("text"))
    )
    docs = collect_by_id(
        docs.withColumn("real", tokens.count_tokens(spark)).drop("text")
    )
    for lang in {doc.lang for doc in docs.values()}:
        lang_docs = [doc for doc in docs.values() if doc.lang == lang]
        assert sum(doc.n_tokens for doc in lang_docs) == pytest.approx(
            sum(doc.real for doc in lang_docs), rel=0.06
        )

    sampled = [
        docs[row.doc_id] for row in queries.source_mix(spark, data_dir).collect()
    ]
    assert sum(doc.real for doc in sampled) == pytest.approx(
        sum(doc.real for doc in docs.values()) / 2, rel=0.06
    )
    for margin in queries.MIX_MARGINS:
        weights = {
            k: v**margin.smoothing
            for k, v in compute_shares(
                docs.values(), margin.column, lambda d: d.real
            ).items()
        }
        targets = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_shares(
            sampled, margin.column, lambda doc: doc.real
        ) == pytest.approx(targets, abs=0.025)


def test_token_counts_match_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    counts = read_input(spark, data_dir, "documents").select(
        "doc_id", tokens.count_tokens(spark)
    )
    expected = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in texts.items()
    }
    assert dict(counts.collect()) == expected


def test_packed_pieces(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        bounds = [0, *reversed(range(len(ids), 0, -2048))]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    actual = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    lengths = sorted((row.length for row in actual), reverse=True)
    assert len({row.sequence_id for row in actual}) == len(
        reference_best_fit(lengths, 2048)
    )


def test_no_50_gram_is_shared_across_documents_after_dedup(spark, data_dir):
    seen = set()
    actual = queries.repeated_passages(spark, data_dir).collect()
    for row in actual:
        words = row.text.encode().lower().split()
        ngram_hashes = {
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        }
        assert not ngram_hashes & seen
        seen |= ngram_hashes
    assert 0 < sum(row.n_removed_words > 0 for row in actual) < len(actual) / 4


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_connected_components(fingerprints, close(fingerprints, 4))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(texts)
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, data_dir).collect()))
        == expected
    )


def test_repeated_bytes(spark, data_dir, texts):
    actual = collect_by_id(queries.repeated_bytes(spark, data_dir))
    assert actual.keys() == texts.keys()
    for doc_id, (deduped_bytes, spans) in brute_force_dedup(texts, 100).items():
        size = len(texts[doc_id].encode())
        assert actual[doc_id][1:] == (
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )


def test_quality_on_held_out_labels(spark, sample_root):
    docs, labels = (
        read_input(spark, str(sample_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    graded = queries.grade_documents(docs, labels.filter("doc_id % 4 != 0"))
    held_out = graded.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    keep_rates = dict(
        held_out.groupBy(expr("quality * (2 - toxic)"))
        .agg(avg(col("keep").cast("int")))
        .collect()
    )
    assert (
        keep_rates[queries.CLEAN] > 0.99
        and keep_rates[queries.JUNK] < 0.05
        and keep_rates[queries.TOXIC] < 0.05
    )
