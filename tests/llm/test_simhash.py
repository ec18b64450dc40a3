"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, posexplode, size, xxhash64

from tallyhaul.llm import simhash
from tallyhaul.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_components,
    reference_simhash_components,
    reference_simhash,
    to_signed_int64,
    table,
)
from tests.support import to_multiset


def make_near_duplicate_texts():
    """Generate chains of texts in which consecutive texts differ by at most one word."""
    rng, texts = random.Random(2), []
    for _ in range(6):
        words = [f"W{rng.randrange(999)}" for _ in range(300)]
        for _ in range(12):
            words[rng.randrange(300)] = "edit"
            texts.append(" ".join(words))
    return texts


def make_random_walk_fingerprints(step_sizes):
    """Generate fingerprints from random bit-flip walks, plus a dense cluster around one of them."""
    rng, fingerprints = random.Random(3), [0, 2**64 - 1, 2**63]
    for _ in range(30):
        fp = rng.getrandbits(64)
        for _ in range(15):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.choice(step_sizes)))
            fingerprints.append(fp)
    fingerprints += [
        fp ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(250)
    ]
    return [to_signed_int64(fp) for fp in fingerprints]


@pytest.mark.parametrize(
    "text", ["", " ", "One", "a\x0bB", "É b c D", "a b a b a b", "a b c d"]
)
def test_fingerprint_matches_reference_simhash(text):
    assert SimHashConfig().fingerprint(text.encode()) == reference_simhash(text)


def test_groups_match_pairwise_reference(documents):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(make_near_duplicate_texts(), 100)]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_simhash_components([fp for _, fp in fingerprints], 3)
    expected = [
        (
            doc_id,
            fp,
            min(
                {n for n, other in fingerprints if other in components[fp]} - {None},
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    assert max(map(len, components.values())) > 2
    assert to_multiset(
        find_near_duplicate_groups(documents(rows)).drop("document")
    ) == to_multiset(expected)


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 4), (3, 4), (3, 2048), (6, 16)])
def test_tiling_preserves_connected_components(spark, many_tasks, radius, tile_size):
    fingerprints = make_random_walk_fingerprints([radius, radius, radius + 1])
    df = table(spark, zip(fingerprints), "fingerprint long")
    edges_df = simhash.find_fingerprint_edges(
        df, SimHashConfig(radius=radius, tile_size=tile_size)
    )
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == reference_simhash_components(fingerprints, radius)


@pytest.mark.parametrize(("cells", "tables"), [(2**16, 4), (2**22, 10), (2**30, 20)])
def test_large_corpus_bucketing_preserves_connected_components(
    spark, monkeypatch, cells, tables
):
    fingerprints = make_random_walk_fingerprints([3, 3, 4])
    large_corpus_buckets = simhash.cells_of(3, cells)
    monkeypatch.setattr(simhash, "cells_of", lambda *_: large_corpus_buckets)
    df = table(spark, zip(fingerprints), "fingerprint long")
    assert df.select(size(large_corpus_buckets)).first()[0] == tables
    edges_df = simhash.find_fingerprint_edges(df)
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == reference_simhash_components(fingerprints, 3)


def test_bucket_count_can_exceed_single_band_cardinality(spark):
    fingerprints_df = spark.range(2**18).select(xxhash64("id").alias("fingerprint"))
    buckets_df = fingerprints_df.select(
        posexplode(simhash.cells_of(3, 2**24))
    ).distinct()
    assert (
        buckets_df.groupBy("pos").count().agg(F.min("count")).first()[0] > 0.98 * 2**18
    )


def test_tiles_are_bounded_in_size_and_paired_only_within_radius(spark):
    df = table(spark, zip(make_random_walk_fingerprints([9])), "fingerprint long")
    pairs_df = simhash.build_tile_pairs(df, SimHashConfig(tile_size=8))
    popcount_diff = bit_count(col("partner")[0]) - bit_count(col("tile")[0])
    assert set(to_multiset(pairs_df.select(popcount_diff))) == {(0,), (1,), (2,), (3,)}
    assert pairs_df.agg(F.max(size("tile"))).first()[0] < 24


def test_drop_near_duplicates_keeps_first_row_per_group_with_all_columns(documents):
    df = documents(
        [(7, "Same  Words here"), (3, "same words\nhere"), (3, "same words\nhere")]
    )
    edge_cases = [
        (None, ""),
        (8, None),
        (8, " "),
        (9, " "),
        (None, "other"),
        (None, "OTHER"),
    ]
    deduplicated_df = drop_near_duplicates(df.union(documents(edge_cases)))
    assert deduplicated_df.columns == df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([3, 8, None])
    )


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicate_groups(documents([])).isEmpty()
