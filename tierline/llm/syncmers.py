"""Document fingerprinting with closed syncmers (Edgar, 2021), using built-in Spark functions.

A text is a sequence of symbols, by default words. A k-mer is an *anchor* if its s-mer with the
minimum hash is its first or last. Unlike minimizers, selection depends only on the k-mer itself,
so a passage has the same anchors wherever it appears. Any `k - s` consecutive k-mers include
an anchor, and anchor density is about `2 / (k - s + 1)`.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tierline.functions.reuse import bind_once

# Scripts without spaces between words are tokenized one character at a time.
UNSPACED_SCRIPT_RANGES = r"฀-๿぀-ヿ㐀-鿿"
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

# An anchor is encoded as one integer: 31 bits of hash, a sentinel bit, and 31 bits of position.
SENTINEL_BIT = 1 << 31


@dataclass(frozen=True)
class Syncmers:
    """Extracts closed syncmers of `k` symbols using s-mers of length `s`. `symbols` is the tokenizing regex."""

    k: int = 5
    s: int = 2
    symbols: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError("Expected 1 <= s < k")

    def anchors(self, text: Column) -> Column:
        """Return a text's anchors in order, as structs of `position` (0-based, in symbols) and `hash` (8 hex digits).

        If a text has no anchor because it is null, empty or very short, the whole text is used as a single anchor.
        """
        return transform(
            self.marks(text),
            lambda anchor: struct(
                _anchor_position(anchor).alias("position"),
                _anchor_hash_hex(anchor).alias("hash"),
            ),
        )

    def fingerprint(self, text: Column) -> Column:
        """Return all anchor hashes in order, separated by spaces. Equal texts have equal fingerprints."""
        return format_fingerprint(self.marks(text))

    def marks(self, text: Column) -> Column:
        """Return the `anchors` encoded as integers, for `format_fingerprint` and `find_shared_regions`."""
        smers_per_kmer = self.k - self.s + 1

        def window_starts(items: Column, window_size: int) -> Column:
            return when(
                F.size(items) >= window_size,
                sequence(lit(0), F.size(items) - window_size),
            ).otherwise(array())

        def hash_smers(symbols: Column) -> Column:
            return transform(
                window_starts(symbols, self.s),
                lambda i: xxhash64(*_consecutive_items(symbols, i, self.s)),
            )

        def is_closed(hashes: list[Column]) -> Column:
            edge_min = least(hashes[0], hashes[-1])
            return reduce(
                and_, (edge_min <= other for other in hashes[1:-1]), lit(True)
            )

        def select_anchors(hashes: Column) -> Column:
            positions = F.filter(
                window_starts(hashes, smers_per_kmer),
                lambda i: is_closed(_consecutive_items(hashes, i, smers_per_kmer)),
            )
            return transform(
                positions,
                lambda i: _encode_anchor(
                    i, *_consecutive_items(hashes, i, smers_per_kmer)
                ),
            )

        full_text = coalesce(text, lit(""))
        encoded_anchors = bind_once(
            bind_once(regexp_extract_all(full_text, lit(self.symbols), 0), hash_smers),
            select_anchors,
        )
        return bind_once(
            encoded_anchors,
            lambda anchors: when(F.size(anchors) > 0, anchors).otherwise(
                array(_encode_anchor(lit(0), full_text))
            ),
        )


def format_fingerprint(encoded_anchors: Column) -> Column:
    return array_join(transform(encoded_anchors, _anchor_hash_hex), " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' anchor sets, or null if either is null."""

    def jaccard(sets: Column) -> Column:
        union_size = F.size(array_union(sets["left"], sets["right"]))
        return bind_once(
            union_size,
            lambda size: (F.size(sets["left"]) + F.size(sets["right"]) - size) / size,
        )

    anchor_sets = [array_distinct(split(side, " ")) for side in (left, right)]
    return bind_once(
        struct(anchor_sets[0].alias("left"), anchor_sets[1].alias("right")), jaccard
    )


def with_fingerprints(
    docs: DataFrame,
    syncmers: Syncmers = Syncmers(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each row's full text as `output_col`, replacing any existing column of that name.

    Rows are processed independently, so duplicate rows and null ids are preserved, and empty input gives empty output.
    Null text is treated as empty. Fingerprint size is proportional to text length.
    """
    return docs.withColumn(output_col, syncmers.fingerprint(col(text_col)))


def find_shared_regions(
    left: Column, right: Column, syncmers: Syncmers = Syncmers(), min_anchors: int = 3
) -> Column:
    """Find the regions shared by two texts, given their encoded anchors from `Syncmers.marks`.

    Anchors are matched by their first occurrence on each side. Matches with the same offset lie on one diagonal, and
    each diagonal with at least `min_anchors` is a region: `left_start`, `right_start`, `length` (all in symbols)
    and its number of `anchors`. Uses two array sorts per row, so the cost is O(n log n) in text length.
    """

    def indices(items: Column) -> Column:
        return transform(items, lambda _, i: i)

    def match_anchors(merged: Column) -> Column:
        # Equal hashes sort together, right side first and in reverse order, so the first occurrences are adjacent.
        def is_match(i: Column) -> Column:
            return shiftright(merged[i].bitwiseXOR(get(merged, i - 1)), 31) == 1

        def encode_match(i: Column) -> Column:
            left_pos = _anchor_position(merged[i])
            right_pos = SENTINEL_BIT - 1 - _anchor_position(merged[i - 1])
            return shiftleft((right_pos - left_pos).cast("long"), 32) + left_pos

        return sort_array(transform(F.filter(indices(merged), is_match), encode_match))

    def group_into_regions(matches: Column) -> Column:
        def offset_at(i: Column) -> Column:
            return shiftright(get(matches, i), 32)

        def build_region(first: Column, last: Column) -> Column:
            start = _anchor_position(matches[first])
            return struct(
                start.alias("left_start"),
                (start + offset_at(first)).cast("int").alias("right_start"),
                (_anchor_position(matches[last]) - start + syncmers.k).alias("length"),
                (last - first + 1).alias("anchors"),
            )

        run_starts = F.filter(
            indices(matches), lambda i: ~offset_at(i).eqNullSafe(offset_at(i - 1))
        )
        run_ends = F.filter(
            indices(matches), lambda i: ~offset_at(i).eqNullSafe(offset_at(i + 1))
        )
        return F.filter(
            zip_with(run_starts, run_ends, build_region),
            lambda region: region["anchors"] >= min_anchors,
        )

    tagged_anchors = transform(left, lambda anchor: anchor + SENTINEL_BIT), transform(
        right, lambda anchor: anchor.bitwiseXOR(SENTINEL_BIT - 1)
    )
    return bind_once(
        bind_once(sort_array(concat(*tagged_anchors)), match_anchors),
        group_into_regions,
    )


def explode_shared_regions(
    pairs: DataFrame, syncmers: Syncmers = Syncmers(), min_anchors: int = 3
) -> DataFrame:
    """Return one row per text pair and region from `find_shared_regions`. `pairs` has `pair_id`, `left` and `right`."""
    left, right = (syncmers.marks(col(side)) for side in ("left", "right"))
    return pairs.select(
        "pair_id", inline(find_shared_regions(left, right, syncmers, min_anchors))
    )


def _consecutive_items(items: Column, start: Column, count: int) -> list[Column]:
    return [
        items[start + offset] if offset else items[start] for offset in range(count)
    ]


def _encode_anchor(position: Column, *hash_inputs: Column) -> Column:
    return xxhash64(*hash_inputs).bitwiseAND((SENTINEL_BIT - 1) << 32) + position


def _anchor_position(anchor: Column) -> Column:
    return anchor.bitwiseAND(SENTINEL_BIT - 1).cast("int")


def _anchor_hash_hex(anchor: Column) -> Column:
    """Format an encoded anchor's hash as eight hex digits. The top bit is set to avoid leading zeros."""
    return F.hex(shiftright(anchor, 32) + SENTINEL_BIT)
