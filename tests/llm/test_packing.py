import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_text
from tierline.llm import packing, tokens
from tierline.llm.arrays import Texts

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "!",
    "'s",
    "'",
    "re",
    "a",
    "The",
    "é",
    "ß",
    "中",
    "😀",
    "12",
    " ",
    " ",
    "\x85",
    "\x1c",
    "<|endoftext|>",
)


def get_tokenizer_path(name: str = tokens.DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    free_capacities = []
    for size in sizes:
        tightest_fit = min(
            (free for free in free_capacities if free >= size), default=None
        )
        if tightest_fit is not None:
            free_capacities.remove(tightest_fit)
        free_capacities.append(
            (capacity if tightest_fit is None else tightest_fit) - size
        )
    return sorted(free_capacities)


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(4_000)
    ]
    ids, bounds = tokens.Encoder(get_tokenizer_path(name).read_text()).encode(
        Texts.of(pa.array(texts).cast(pa.binary()))
    )
    expected = Tokenizer.from_file(str(get_tokenizer_path(name))).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("cache_bytes", [0, 4_000, tokens.CACHE_BYTES])
def test_word_cache_preserves_token_ids_with_invalid_utf8(monkeypatch, cache_bytes):
    monkeypatch.setattr(tokens, "CACHE_BYTES", cache_bytes)
    # The last three fragments are deliberately invalid UTF-8.
    rng = random.Random(2)
    fragments = [*map(str.encode, FRAGMENTS), b"\xff", b"\xc3", b"\xe4\xb8"]
    encoder = tokens.Encoder(get_tokenizer_path().read_text())
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    batches = [
        [b"".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(40)]
        for _ in range(30)
    ]
    for texts in ([b""], *batches, batches[-1], [b"", b""]):
        ids, bounds = encoder.encode(Texts.of(pa.array(texts, pa.binary())))
        expected = [
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_linear_search(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=300)
    used_by_bin = {}
    for size, (bin_id, offset) in zip(sizes, packing.best_fit(sizes, capacity)):
        assert offset == used_by_bin.get(bin_id, 0)
        used_by_bin[bin_id] = offset + size
    assert sorted(
        capacity - used for used in used_by_bin.values()
    ) == reference_best_fit(sizes, capacity)


@pytest.mark.parametrize("pieces_per_shard", [100_000, 500])
def test_packed_sequences_round_trip_every_document(spark, pieces_per_shard):
    rng = random.Random(1)
    rows, texts = make_edge_case_rows(rng)
    regular_texts = {
        doc_id: random_text(rng, rng.randint(1, 60)) for doc_id in range(300)
    } | {300: " a" * 127, 301: " a" * 128}
    docs = make_documents_df(spark, [*rows, *regular_texts.items()]).withColumn(
        "length", lit("mine")
    )
    packed_df = packing.pack_pieces(
        tokens.tokenize_documents(docs, 128).withColumn("offset", lit(-1)),
        128,
        pieces_per_shard,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }

    reconstructed = {}
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    for piece in pieces:
        ids = reconstructed.setdefault(piece.doc_id, [])
        assert piece.start == len(ids) and (piece.piece == 0 or piece.length == 128)
        ids += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in (texts | regular_texts).items()
    }
    assert [piece.length for piece in pieces if piece.doc_id in (300, 301)] == [
        128,
        1,
        128,
    ]
    assert max(map(len, sequences.values())) == 128
    reference_count = len(
        reference_best_fit(
            sorted((piece.length for piece in pieces), reverse=True), 128
        )
    )
    assert (
        len(sequences) == reference_count
        if pieces_per_shard > len(pieces)
        else len(sequences) <= 1.01 * reference_count
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_pieces(
            tokens.tokenize_documents(make_documents_df(spark, {}))
        ).count()
        == 0
    )
