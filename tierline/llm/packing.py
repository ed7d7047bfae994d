"""Best-fit packing of token pieces into training sequences (Ding et al., "Fewer truncations", 2024)."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tierline.llm.corpus import materialize

PIECES_PER_SHARD = 100_000
PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


class OpenBins:
    """Bins indexed by remaining capacity, with a segment tree for best-fit lookup in logarithmic time.

    Leaf `r` stores `r` if any bin has exactly that capacity left. Internal nodes store their children's maximum.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        if remaining:
            self._with_room[remaining].append(bin_id)
            self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its id and remaining capacity, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and self._most[node] != max_remaining:
            self._most[node] = max_remaining
            max_remaining = max(max_remaining, self._most[node ^ 1])
            node = node // 2


def best_fit(sizes: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item to its best-fit bin and return (bin id, offset) pairs. Sizes must be positive."""
    bins = OpenBins(capacity)
    num_bins = 0
    placements = []
    for size in sizes:
        bin_id, remaining = bins.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins.add(bin_id, remaining - size)
        placements.append((bin_id, capacity - remaining))
    return placements


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, using best-fit decreasing.

    `pieces` must be unique on (`doc_id`, `piece`) and have a `length` from 1 to `max_tokens`, as returned by
    `tokenize_documents`; any other length raises an error. Other columns are passed through, and an existing
    placement is overwritten. Ties on length are broken by id.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, regardless of source. Each shard
    has the corpus's length distribution and is packed independently, which costs about one extra sequence
    per shard. Only ids and lengths are sent to the packing UDF. Empty input gives empty output.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_shards = pieces.count() // pieces_per_shard + 1
    shard = pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("shard")
    piece_lengths = pieces.select(
        col("doc_id").cast("long"), col("piece").cast("int"), "length", shard
    )
    placements = piece_lengths.groupBy("shard").applyInArrow(
        lambda table: _pack_shard(table, max_tokens, num_shards), PLACEMENT_SCHEMA
    )
    return pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces into one row per sequence, with its token `ids` and each document's start offset."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_shard(pieces: pa.Table, max_tokens: int, num_shards: int) -> pa.Table:
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > max_tokens:
        raise ValueError(f"Every piece needs a length between 1 and {max_tokens}")
    bin_id, offset = np.array(best_fit(lengths.tolist(), max_tokens), np.int64).T
    sequence_id = bin_id * num_shards + pieces["shard"][0].as_py()
    return pa.table(
        {
            "doc_id": pieces["doc_id"],
            "piece": pieces["piece"],
            "sequence_id": sequence_id,
            "offset": offset.copy(),
        }
    )
