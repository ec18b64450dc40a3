"""Near-duplicate detection with SimHash, using exact tile-by-tile fingerprint comparison.

A tile is a bounded set of distinct fingerprints with the same popcount. Tile pairs whose popcounts
differ by more than the Hamming radius cannot contain a match and are pruned. The remaining pairs
are compared exhaustively using XOR and popcount.

Tiles are built within cells (LSH buckets) so that the number of tile pairs grows linearly rather
than quadratically with the corpus. Fingerprints within the radius match exactly in at least one of
radius + 1 bands, so bucketing by each band's leading bits loses no matches. If one band has too few
bits for the corpus size, more bands are used, and each combination of all but `radius` bands
defines a hash table (Manku, Jain and Das Sarma, 2007). Each task reduces its edges to star graphs
before emitting them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhaul.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    filter_documents_by_key,
    encode_utf8,
)
from tallyhaul.llm.tasks import Batches, BatchOutput, map_batches, split_batches
from tallyhaul.operators.components import find_component_roots
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import materialize

_BITS = 64
_SHINGLES_AT_ONCE = 2**15
_ROWS_AT_ONCE = 32
_LINKS_AT_ONCE = 2**20

# The most common popcount covers about 10% of fingerprints, so it fills about one tile per cell.
_TILES_PER_CELL = 8


@dataclass(frozen=True)
class SimHashConfig:
    """Parameters for SimHash near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter text forms a single shingle.
        radius: maximum Hamming distance between matching fingerprints.
        seed: XXH64 seed.
        tile_size: target number of fingerprints per tile. Does not affect results.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.tile_size < 1 or not 0 <= self.radius < _BITS:
            raise ValueError(f"{self} is out of range")

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes.

        Splits on ASCII whitespace and lowercases only A-Z. Returns 0 if the text has no words.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
        )
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        bit_counts = np.zeros(_BITS, np.int64)
        num_shingles = 0
        while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
            )
            num_shingles += len(chunk)
        return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group documents into connected components of matching fingerprints.

    Returns one row per input row with `document` (see `document_key`), `doc_id`, the signed
    `fingerprint` and `component_id`, the smallest ID in the group.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are
    preserved. Rows with a null ID are also matched, and a group with only null IDs gets a null
    `component_id`. Empty input produces empty output. Texts are never truncated, and other columns
    are ignored.
    """
    members = _with_roots(documents, config)
    groups = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = lookup_join(members, groups, "root")
    return grouped.select("document", "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns."""
    # Break ties by document key when different texts in a group share the smallest ID.
    min_key = F.min(struct(col("doc_id").isNull(), "document"))["document"].alias(
        "document"
    )
    return filter_documents_by_key(
        documents, _with_roots(documents, config).groupBy("root").agg(min_key)
    )


def compute_fingerprints(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `document` key and the `fingerprint` of its full text."""

    def fingerprint_batches(batches: Batches) -> Iterator[BatchOutput]:
        for batch in split_batches(batches, "text"):
            fingerprints = [
                config.fingerprint(text) for text in batch["text"].to_pylist()
            ]
            yield {"document": batch["document"], "fingerprint": fingerprints}

    texts = documents.select(document_key(), encode_utf8("text"))
    return map_batches(
        texts, fingerprint_batches, f"document {DOCUMENT_KEY_TYPE}, fingerprint long"
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as the full match graph."""
    pairs = build_tile_pairs(fingerprints, config).select("tile", "partner")
    return map_batches(
        pairs, partial(_compare_tiles, config.radius), "one long, other long"
    )


def build_tile_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Pair each `tile` with every `partner` in its cell whose popcount is 0 to `radius` higher."""
    tiles = _build_tiles(fingerprints, config)
    probe_tiles = (
        tiles.withColumn("more_ones", explode(lit(list(range(config.radius + 1)))))
        .withColumn("partner_slice", explode(sequence(lit(0), col("slices") - 1)))
        .where((col("more_ones") > 0) | (col("slice") <= col("partner_slice")))
        .withColumns(
            {"ones": col("ones") + col("more_ones"), "slice": col("partner_slice")}
        )
    )
    partner_tiles = tiles.select("cell", "ones", "slice", col("tile").alias("partner"))
    return probe_tiles.join(partner_tiles, ["cell", "ones", "slice"])


def cells_of(radius: int, cells_per_table: float) -> Column:
    """Return an array with the cell ID of `fingerprint` in each hash table.

    Any two fingerprints within the radius share at least one cell. More bands give longer keys but
    also more tables. The band count is chosen to minimize comparisons and does not affect results.
    """
    target_bits = math.ceil(math.log2(max(cells_per_table, 2)))

    def estimate_cost(num_bands: int) -> int:
        missing_bits = max(0, target_bits - _BITS // num_bands * (num_bands - radius))
        return math.comb(num_bands, radius) * 2**missing_bits

    num_bands = min(range(radius + 1, _BITS + 1), key=estimate_cost)
    band_bits = _BITS // num_bands
    bands_per_key = num_bands - radius
    prefix_bits = min(band_bits, math.ceil(target_bits / bands_per_key))

    def extract_prefix(band: int) -> Column:
        shifted = shiftrightunsigned(
            "fingerprint", (band + 1) * band_bits - prefix_bits
        )
        return shifted.bitwiseAND(2**prefix_bits - 1)

    keys = [
        sum(
            extract_prefix(band) * 2 ** (i * prefix_bits)
            for i, band in enumerate(key_bands)
        )
        for key_bands in combinations(range(num_bands), bands_per_key)
    ]
    return array(*[key * len(keys) + table for table, key in enumerate(keys)])


def _with_roots(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return `document`, `doc_id`, `fingerprint` and the group's smallest fingerprint as `root`."""
    fingerprints = materialize(compute_fingerprints(documents, config))
    roots = find_component_roots(
        find_fingerprint_edges(fingerprints, config), "one", "other"
    )
    joined = lookup_join(
        fingerprints.withColumn("node", col("fingerprint")), roots, "node", "left"
    )
    root = coalesce("root", "node").alias("root")
    return joined.select("document", "document.doc_id", "fingerprint", root)


def _build_tiles(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Group distinct fingerprints by cell and popcount, splitting large cells into hash slices."""
    cells = cells_of(
        config.radius, fingerprints.count() / (config.tile_size * _TILES_PER_CELL)
    )
    distinct = fingerprints.select("fingerprint").distinct()
    bucketed = distinct.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(cells).alias("cell"),
    )
    counts_by_cell = bucketed.groupBy("cell", "ones").count().groupBy("cell")
    slice_counts = counts_by_cell.agg(
        ceil(F.max("count") / config.tile_size).alias("slices")
    )
    slice_id = pmod(xxhash64("fingerprint"), col("slices"))
    return (
        lookup_join(bucketed, slice_counts, "cell")
        .groupBy("cell", "ones", "slices", slice_id.alias("slice"))
        .agg(collect_list("fingerprint").alias("tile"))
    )


def _compare_tiles(radius: int, batches: Batches) -> Iterator[BatchOutput]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        for tile, partner in zip(batch["tile"], batch["partner"]):
            for edges in _find_pairs_within_radius(
                tile.values.to_numpy(), partner.values.to_numpy(), radius
            ):
                edge_buffer.append(edges)
                num_buffered += len(edges)
                if num_buffered > _LINKS_AT_ONCE:
                    yield _to_star_edges(np.concatenate(edge_buffer))
                    edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _to_star_edges(np.concatenate(edge_buffer))


def _find_pairs_within_radius(
    tile: np.ndarray, partner: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs within the Hamming radius, scanning the tile in blocks that fit in CPU cache."""
    for start in range(0, len(tile), _ROWS_AT_ONCE):
        block = tile[start : start + _ROWS_AT_ONCE]
        within_radius = (
            np.bitwise_count((block[:, None] ^ partner).view(np.uint64)) <= radius
        )
        if within_radius.any():
            row_indices, col_indices = np.divmod(
                np.flatnonzero(within_radius), len(partner)
            )
            yield np.column_stack([block[row_indices], partner[col_indices]])


def _to_star_edges(edges: np.ndarray) -> BatchOutput:
    """Reduce edges to star graphs that link each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return {"one": nodes[is_leaf], "other": nodes[root[is_leaf]]}
