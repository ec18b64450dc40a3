"""Exact deduplication with hierarchical block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id.
Adjacent ids are then paired and the pairs assigned ids in the same way, level by level, until each
document has a single id (Karp, Miller and Rosenberg, 1972). Hashes only select the sort bucket.
Ids come from comparing full values, so different texts never share an identity.

The texts are shuffled once. Later levels shuffle a few integers per block, halving at each level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from tallyhaul.llm.corpus import document_key, filter_documents_by_key, encode_utf8
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import materialize

BLOCK_BYTES = 1024

# A block id encodes its level, its value's sort bucket and the value's rank within that bucket.
_NUM_BUCKETS = 2**20
_RANKS_PER_BUCKET = 2**32

# Blocks that occur at most this many times are never salted across buckets.
_HOT_BLOCK_THRESHOLD = 256


def find_exact_duplicate_groups(
    documents: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose texts are byte-for-byte identical.

    Returns `document` (see `document_key`), `doc_id`, the text's `identity`, the group's largest
    id as `keep_id`, its input row count as `group_size`, and the `kept` flag.

    Null text is treated as empty, and a null id ranks below all others. Rows with the same id and
    text produce one output row, but all count towards `group_size`. Empty input gives empty output.
    Texts are compared in full regardless of length, and other columns are ignored.
    """
    identities = materialize(
        compute_text_identities(documents, block_bytes=block_bytes)
    )
    members = identities.withColumn("doc_id", col("document.doc_id"))
    groups = members.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return lookup_join(members, groups, "identity").select(
        "document", "doc_id", "identity", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(
    documents: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest id and all its columns."""
    groups = find_exact_duplicate_groups(documents, block_bytes=block_bytes)
    return filter_documents_by_key(documents, groups.where("kept"))


def compute_text_identities(
    documents: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each `document` with its row count (`repeats`) and an `identity` unique to its text.

    Identities depend on the set of documents, but not on their order or partitioning.
    """
    if block_bytes < 1:
        raise ValueError(f"blocks cannot have {block_bytes} bytes")
    block_ids = _assign_block_ids(_split_into_blocks(documents, block_bytes))
    max_index = block_ids.agg(F.max("last_place")).first()[0] or 0
    has_single_id = col("last_place") == 0
    resolved_dfs = [block_ids.where(has_single_id)]
    for level in range(1, max_index.bit_length() + 1):
        block_ids = materialize(
            _assign_pair_ids(block_ids.where(~has_single_id), level)
        )
        resolved_dfs.append(block_ids.where(has_single_id))
    identities = union_by_name(*resolved_dfs).groupBy(
        "document", col("name").alias("identity")
    )
    return identities.agg(F.sum("repeats").alias("repeats"))


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks. The last may be short, and an empty text gives one empty block."""
    last_index = floor(greatest(length("text") - 1, lit(0)) / block_bytes).cast("int")
    exploded = documents.select(document_key(), encode_utf8("text")).withColumn(
        "place", explode(sequence(lit(0), last_index))
    )
    block = substring("text", col("place") * block_bytes + 1, block_bytes)
    blocks = exploded.withColumns({"last_place": last_index, "block": block}).drop(
        "text"
    )
    return blocks.withColumn("digest", xxhash64("block"))


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace each block with its id, stored in the `name` column.

    Hot blocks are salted across several buckets and get a different id in each. One representative
    per bucket is then used to map those ids to a single canonical id.
    """
    with_salt_counts = blocks.join(
        broadcast(_compute_salt_counts(blocks)), "digest", "left"
    )
    salt = pmod(xxhash64("document", "place"), col("lanes"))
    window = Window.partitionBy("bucket").orderBy("block")
    is_first_copy = row_number().over(window) == F.rank().over(window)
    block_ids = materialize(
        with_salt_counts.withColumn("bucket", _hash_bucket(col("digest"), salt)).select(
            "document",
            "place",
            "last_place",
            _make_block_id(0, dense_rank().over(window)),
            when(col("lanes").isNotNull() & is_first_copy, col("block")).alias(
                "specimen"
            ),
        )
    )
    representatives = block_ids.select("name", "specimen").dropna()
    canonical_ids = representatives.groupBy("specimen").agg(
        F.min("name").alias("shared_name")
    )
    id_mapping = lookup_join(representatives, canonical_ids, "specimen").drop(
        "specimen"
    )
    return lookup_join(block_ids, materialize(id_mapping), "name", "left").select(
        "document",
        "place",
        "last_place",
        coalesce("shared_name", "name").alias("name"),
        lit(1).cast("long").alias("repeats"),
    )


def _compute_salt_counts(blocks: DataFrame) -> DataFrame:
    """Return the salt count (`lanes`) for each hot `digest`, in fewer than _NUM_BUCKETS rows."""
    counts = materialize(
        blocks.groupBy("digest").count().where(col("count") > _HOT_BLOCK_THRESHOLD)
    )
    rows_per_salt = max(
        _HOT_BLOCK_THRESHOLD,
        (counts.agg(F.sum("count")).first()[0] or 0) // _NUM_BUCKETS,
    )
    num_salts = ceil(col("count") / rows_per_salt)
    return counts.where(num_salts > 1).select("digest", num_salts.alias("lanes"))


def _assign_pair_ids(block_ids: DataFrame, level: int) -> DataFrame:
    """Replace each pair of adjacent ids with one id. An unpaired last id pairs with sentinel 0."""
    is_left = col("place") % 2 == 0
    parent_indices = [
        shiftright(column, 1).alias(column) for column in ("place", "last_place")
    ]
    pairs = block_ids.groupBy("document", *parent_indices).agg(
        F.max(when(is_left, col("name")).otherwise(0)).alias("left"),
        F.max(when(~is_left, col("name")).otherwise(0)).alias("right"),
        F.sum(when(is_left, col("repeats"))).alias("repeats"),
    )
    rank = row_number().over(Window.partitionBy("bucket").orderBy("left", "right"))
    pair_ids = (
        pairs.select("left", "right")
        .distinct()
        .withColumn("bucket", _hash_bucket(col("left"), col("right")))
        .select("left", "right", _make_block_id(level, rank))
    )
    return lookup_join(pairs, pair_ids, ["left", "right"]).drop("left", "right")


def _hash_bucket(*columns: Column) -> Column:
    return pmod(xxhash64(*columns), lit(_NUM_BUCKETS))


def _make_block_id(level: int, rank: Column) -> Column:
    return ((col("bucket") + level * _NUM_BUCKETS) * _RANKS_PER_BUCKET + rank).alias(
        "name"
    )
