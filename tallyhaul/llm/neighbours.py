"""Approximate nearest neighbour search by Euclidean distance, on a sharded index of pruned graphs.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors
cannot cause skew. Each shard has its own graph. Queries are sent to every shard in blocks, and the
per-shard results are merged into a global top k.

Both inputs have `vec_id` and `embedding`. A row is dropped if its id is null, or its vector is
null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
smallest vector. Only vectors of the same dimension are compared. Other columns are ignored.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallyhaul.llm.pruned_graph import (
    NO_NODE,
    Graph,
    GraphConfig,
    beam_search,
    build_graph,
)
from tallyhaul.llm.tasks import Batches, BatchOutput, map_batches, ship_library
from tallyhaul.operators.grouping import split_hot_keys, union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import materialize

_QUERIES_PER_BLOCK = 256

# The ids of node n, sorted ascending, are ids[starts[n]:starts[n + 1]]. Matrices are flattened.
_INDEX_SCHEMA = (
    "dimensions int, shard long, vectors {vector_type}, edges array<int>, entries array<long>, "
    "starts array<long>, ids array<long>"
)

# Maps (graph, query vectors, n) to at least n candidate nodes per query, nearest first.
_SearchFunction = Callable[[Graph, np.ndarray, int], np.ndarray]


def build_index(
    embeddings: DataFrame, shard_size: int = 8192, config: GraphConfig = GraphConfig()
) -> DataFrame:
    """Build an index with one row per shard of up to roughly `shard_size` vectors.

    Persist the index for repeated searches. Vectors keep their input precision. Identical vectors
    in a shard share one node, which stores all their ids.
    """
    ship_library(embeddings.sparkSession)

    def build_shard(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        matrix = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(ids), -1)
        vectors, node_ids = np.unique(matrix, axis=0, return_inverse=True)
        arrays = {
            **build_graph(vectors.astype(np.float64), config)._asdict(),
            "vectors": vectors,
            "starts": np.append(0, np.cumsum(np.bincount(node_ids))),
            "ids": ids[np.lexsort([ids, node_ids])],
        }
        shard = table.select(["dimensions", "shard"]).slice(0, 1)
        for name, array in arrays.items():
            shard = shard.append_column(name, pa.array([array.ravel()]))
        return shard

    partitioned = _partition_vectors(embeddings, "shard", shard_size)
    schema = _INDEX_SCHEMA.format(vector_type=dict(partitioned.dtypes)["embedding"])
    return partitioned.groupBy("dimensions", "shard").applyInArrow(build_shard, schema)


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, beam_width: int = 96
) -> DataFrame:
    """Return the top `k` matches per `query_id` as `rank` (from 1), `vec_id` and distance `score`.

    A query never matches its own id. Ties go to the smaller id, and if there are fewer than `k`
    candidates, all are returned. Scores are exact, in double precision. The result is empty if
    either input is empty.
    """

    def search_beam(
        graph: Graph, vectors: np.ndarray, min_candidates: int
    ) -> np.ndarray:
        return beam_search(graph, vectors, max(beam_width, min_candidates))[0]

    return _find_nearest_neighbours(index, queries, k, search_beam)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 10, beam_width: int = 96
) -> float:
    """Compute recall@k against a brute-force search over all shards."""

    def search_brute_force(
        graph: Graph, vectors: np.ndarray, min_candidates: int
    ) -> np.ndarray:
        distances = [
            np.sum((graph.vectors - vector) ** 2, axis=1) for vector in vectors
        ]
        return np.argsort(distances, axis=1)[:, : max(beam_width, min_candidates)]

    retrieved = search_index(index, queries, k, beam_width).withColumn(
        "found", lit(True)
    )
    ground_truth = _find_nearest_neighbours(index, queries, k, search_brute_force).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    hits, total = ground_truth.agg(count("found"), count("*")).first()
    return hits / total if total else 1.0


def _partition_vectors(
    embeddings: DataFrame, partition_col: str, target_size: int
) -> DataFrame:
    """Hash-partition valid vectors, per `dimensions`, into groups of up to about `target_size`."""
    rows = embeddings.select(col("vec_id").cast("long"), "embedding").dropna()
    dimensions = size("embedding").alias("dimensions")
    partition_counts = materialize(
        rows.groupBy(dimensions).agg(ceil(count("*") / target_size).alias("parts"))
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    # Count the ids on their own to avoid shuffling the vectors of unique ids.
    duplicates, unique, _ = split_hot_keys(rows, col("vec_id"), more_than=1)
    min_embedding = F.min("embedding").alias("embedding")
    deduplicated = union_by_name(
        unique.where(is_valid),
        duplicates.where(is_valid).groupBy("vec_id").agg(min_embedding),
    )
    partition_id = pmod(xxhash64("vec_id"), col("parts")).alias(partition_col)
    with_counts = lookup_join(
        deduplicated.select("*", dimensions), partition_counts, "dimensions"
    )
    return with_counts.select("dimensions", partition_id, "vec_id", "embedding")


def _find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int, find: _SearchFunction
) -> DataFrame:
    query_blocks = (
        _partition_vectors(queries, "block", _QUERIES_PER_BLOCK)
        .groupBy("dimensions", "block")
        .agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
    )
    shards = index.groupBy("dimensions").agg(F.max("shard").alias("last_shard"))
    routed = query_blocks.join(shards, "dimensions").select(
        "dimensions", "queries", explode(sequence(lit(0), "last_shard")).alias("shard")
    )
    block_shard_pairs = routed.join(index, ["dimensions", "shard"]).drop(
        "dimensions", "shard"
    )
    candidates = map_batches(
        block_shard_pairs,
        partial(_search_shards, find, k),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_shards(
    find: _SearchFunction, k: int, batches: Batches
) -> Iterator[BatchOutput]:
    """Yield the top `k` matches per query for each (query block, shard) pair."""
    for batch in batches:
        for pair in batch.to_struct_array():
            vectors, edges, entry_points, starts, ids = (
                pair[name].values.to_numpy()
                for name in (*Graph._fields, "starts", "ids")
            )
            num_nodes = len(starts) - 1
            vectors = vectors.astype(np.float64)
            graph = Graph(
                vectors.reshape(num_nodes, -1),
                edges.reshape(num_nodes, -1),
                entry_points,
            )
            query_ids, queries = pair["queries"].values.flatten()
            queries = (
                queries.flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(len(query_ids), -1)
            )
            matches = []
            # Request k + 1 candidates, since the query may match itself.
            for query_id, query, nodes in zip(
                query_ids.to_pylist(), queries, find(graph, queries, k + 1)
            ):
                nodes = nodes[nodes != NO_NODE]
                scores = np.sqrt(
                    np.cumsum((graph.vectors[nodes] - query) ** 2, axis=1)[:, -1]
                )
                within_cutoff = scores <= np.sort(scores)[: k + 1].max(initial=0)
                ranked = sorted(
                    (score, vec_id)
                    for score, node in zip(
                        scores[within_cutoff].tolist(), nodes[within_cutoff]
                    )
                    for vec_id in ids[starts[node] : starts[node + 1]][: k + 1].tolist()
                    if vec_id != query_id
                )
                matches += [(query_id, vec_id, score) for score, vec_id in ranked[:k]]
            yield matches
