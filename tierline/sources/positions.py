"""Identify rows by their positions in Parquet files, so that joins on their keys shuffle no other columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    when,
    xxhash64,
)

from tierline.runtime import checkpoint_to_shared_dir

# Position columns: the row's file within its partition, and its index within that file.
FILE, ROW = "_position_file", "_position_row"
POSITION_FIELDS = {FILE: "bigint", ROW: "bigint"}

# Each block of consecutive rows is a bitmap with one bit per row.
WORD_BITS, BLOCK_WORDS = 64, 16

# This many blocks cover 200 million rows and take about 40 MB.
MAX_BROADCAST_BLOCKS = 200_000


def with_positions(scan_df: DataFrame) -> DataFrame:
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.withColumns(
        {FILE: xxhash64(metadata["file_name"]), ROW: metadata["row_index"]}
    )


@dataclass(frozen=True)
class Marks:
    """A bitmap of row positions in a table, valid while its files are unchanged. `keys` are its partition columns."""

    blocks: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, partition_cols: Sequence[str]) -> "Marks":
        """Build a bitmap marking the rows of `df`, which must include the position columns."""
        block_index, word_index, bit_mask = _get_bitmap_position()
        words = [
            bit_or(when(word_index == i, bit_mask).otherwise(0))
            for i in range(BLOCK_WORDS)
        ]
        blocks_df = df.groupBy(*partition_cols, FILE, block_index.alias("block")).agg(
            array(*words).alias("words")
        )
        return cls(checkpoint_to_shared_dir(blocks_df), partition_cols)

    def removed_from(self, df: DataFrame) -> DataFrame:
        """Anti-join `df` on its position columns to remove the marked rows, then drop those columns."""
        block_index, word_index, bit_mask = _get_bitmap_position()
        blocks_df = self.blocks.toDF(
            *(f"_marked_{name}" for name in self.blocks.columns)
        )
        is_marked = (block_index == col("_marked_block")) & (
            get("_marked_words", word_index).bitwiseAND(bit_mask) != 0
        )
        for key in (*self.keys, FILE):
            is_marked &= col(key).eqNullSafe(col(f"_marked_{key}"))
        blocks_df = (
            broadcast(blocks_df)
            if blocks_df.count() <= MAX_BROADCAST_BLOCKS
            else blocks_df
        )
        return df.join(blocks_df, is_marked, "left_anti").drop(*POSITION_FIELDS)


def _get_bitmap_position() -> tuple[Column, Column, Column]:
    """Return a row's block index within its file, word index within that block, and bit mask within that word."""
    return (
        expr(f"{ROW} DIV {WORD_BITS * BLOCK_WORDS}"),
        expr(f"int({ROW} DIV {WORD_BITS} % {BLOCK_WORDS})"),
        expr(f"shiftleft(1L, int({ROW} % {WORD_BITS}))"),
    )
