"""Proximity graph for one index shard, based on Vamana (Subramanya et al., "DiskANN", 2019).

Nodes are row indices into a matrix of vectors. Search and pruning are vectorized with NumPy over
batches of nodes. All distances are squared and in single precision, which is accurate enough for
graph traversal.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Padding value for unused slots in a node list.
NO_NODE = -1

_NUM_ENTRY_POINTS = 16
_INSERT_BATCH_SIZE = 256

# Vector components per block, sized to stay in the CPU cache between operations.
_CACHE_BLOCK_SIZE = 2**15

# A beam entry is packed into one integer that sorts by distance. From high bits to low: the 32-bit
# distance, the node id, and a visited bit that is set once the node has been expanded.
_EMPTY_BEAM_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Attributes:
        degree: maximum out-degree after pruning. A node is pruned again at 1.5 times this.
        beam: beam width of the searches for candidate neighbours.
        relaxation: prune an edge if a selected neighbour is this many times closer to its target.
    """

    degree: int = 32
    beam: int = 48
    relaxation: float = 1.2


class Graph(NamedTuple):
    """Distinct vectors, their out-edges, and the entry points for every search."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def build_graph(vectors: np.ndarray, config: GraphConfig) -> Graph:
    """Build a graph by inserting vectors in batches of doubling size. Every node is reachable."""
    points = _scale_to_float32(vectors, vectors)
    order = np.random.default_rng(0).permutation(len(vectors))
    edges = np.full((len(vectors), (config.degree * 3 + 1) // 2), NO_NODE, np.int32)
    inserted = 1
    while inserted < len(order):
        nodes = order[inserted : inserted + min(inserted, _INSERT_BATCH_SIZE)]
        partial_graph = Graph(points, edges, order[: min(inserted, _NUM_ENTRY_POINTS)])
        _, visited = _search(partial_graph, points[nodes], config.beam)
        edges[nodes, : config.degree] = robust_prune(points, nodes, visited, config)
        _add_reverse_edges(points, edges, nodes, config)
        inserted += len(nodes)
    entry_points = order[:_NUM_ENTRY_POINTS]
    return Graph(
        vectors,
        edges,
        np.append(entry_points, _find_unreachable_nodes(edges, entry_points)),
    )


def beam_search(
    graph: Graph, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest nodes found, sorted by distance, and the visited nodes for each query."""
    points, query_points = (
        _scale_to_float32(x, graph.vectors) for x in (graph.vectors, queries)
    )
    return _search(graph._replace(vectors=points), query_points, beam_width)


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's nearest candidates, pruning those occluded by a selected neighbour.

    Candidates that qualify without relaxation take priority. Otherwise a dense cluster would use
    up all edges, and searches could not leave it.
    """
    rows = np.arange(len(nodes))
    deltas = vectors.take(candidates, 0) - vectors[nodes, None]
    distances = _squared_norms(deltas)
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    remaining = np.where(candidates == NO_NODE, np.inf, distances)
    dist_to_selected = np.full_like(distances, np.inf)
    selected = np.full((len(nodes), config.degree), NO_NODE)
    for slot in range(config.degree):
        eligible = dist_to_selected > remaining
        relaxed = ~eligible.any(axis=1)
        eligible[relaxed] = (
            dist_to_selected[relaxed] * config.relaxation**2 > remaining[relaxed]
        )
        nearest = rows, np.where(eligible, remaining, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(eligible[nearest], candidates[nearest], NO_NODE)
        remaining[nearest] = np.inf
        dist_to_selected = np.minimum(
            dist_to_selected,
            distances + distances[nearest][:, None] - 2 * dot_products[nearest],
        )
    return selected


def _search(
    graph: Graph, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    # Each query has one flag per node, preceded by a sentinel flag that marks NO_NODE as seen.
    stride = len(graph.vectors) + 1
    unseen = np.ones(len(queries) * stride, bool)
    flag_offsets = np.arange(len(queries)) * stride + 1
    unseen[flag_offsets + NO_NODE] = False
    beams = np.full((len(queries), beam_width), _EMPTY_BEAM_ENTRY)
    visited = []
    active = np.arange(len(queries))
    candidates = np.tile(graph.entries, (len(queries), 1))
    while len(active):
        flag_indices = (flag_offsets[active, None] + candidates).ravel()
        unseen_indices = np.flatnonzero(unseen.take(flag_indices))
        unseen[flag_indices.take(unseen_indices)] = False
        nodes = candidates.take(unseen_indices)
        rows = unseen_indices // candidates.shape[1]
        distances = _compute_distances(graph.vectors, nodes, queries[active], rows)
        beam_entries = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
        updated_beams = _update_beams(beams[active], rows, beam_entries)

        nearest_unvisited = np.arange(len(active)), (updated_beams & 1).argmin(axis=1)
        current = updated_beams[nearest_unvisited]
        updated_beams[nearest_unvisited] |= 1
        beams[active] = updated_beams
        active = active[current & 1 == 0]
        current = _unpack_node_ids(current[current & 1 == 0])
        visited.append(np.full(len(queries), NO_NODE))
        visited[-1][active], candidates = current, graph.edges[current]
    return _unpack_node_ids(beams), np.column_stack(visited)


def _compute_distances(
    vectors: np.ndarray,
    nodes: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    """Compute the squared distance from each node to its corresponding query."""
    distances = np.empty(len(nodes), np.float32)
    step = _CACHE_BLOCK_SIZE // vectors.shape[1] + 1
    for start in range(0, len(nodes), step):
        block = slice(start, start + step)
        deltas = vectors.take(nodes[block], 0)
        deltas -= queries.take(query_indices[block], 0)
        distances[block] = _squared_norms(deltas)
    return distances


def _update_beams(
    beams: np.ndarray, rows: np.ndarray, beam_entries: np.ndarray
) -> np.ndarray:
    """Merge entries, given in row order, into the beams. Few improve on a beam's worst entry."""
    closer = np.flatnonzero(beam_entries < beams[:, -1].take(rows))
    counts = np.bincount(rows.take(closer), minlength=len(beams))
    new_entries = np.full((len(beams), counts.max()), _EMPTY_BEAM_ENTRY)
    new_entries[np.arange(counts.max()) < counts[:, None]] = beam_entries.take(closer)
    merged = np.concatenate([beams, new_entries], axis=1)
    # A stable sort takes advantage of the already sorted prefix.
    merged.sort(kind="stable")
    return merged[:, : beams.shape[1]]


def _unpack_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    """Extract node ids. An empty entry's low 32 bits are all ones, which decodes to NO_NODE."""
    return beam_entries.astype(np.int32) >> 1


def _scale_to_float32(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Rescale by the shard's typical magnitude so float32 squares do not overflow or underflow."""
    _, exponent = np.frexp(np.median(np.abs(shard_vectors).max(axis=1)))
    return np.ldexp(vectors, -exponent).clip(-1e15, 1e15).astype(np.float32)


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add the reverse of the nodes' edges, pruning any adjacency list that overflows."""
    rows, slots = np.nonzero(edges[nodes] != NO_NODE)
    by_target = np.argsort(edges[nodes[rows], slots], kind="stable")
    targets = edges[nodes[rows], slots][by_target]
    sources = nodes[rows][by_target]
    while len(targets):
        rank_in_target = np.arange(len(targets)) - np.searchsorted(targets, targets)
        slots = np.sum(edges[targets] != NO_NODE, axis=1) + rank_in_target
        fits = slots < edges.shape[1]
        edges[targets[fits], slots[fits]] = sources[fits]
        targets, sources = targets[~fits], sources[~fits]
        full_nodes = np.unique(targets)
        for start in range(0, len(full_nodes), _INSERT_BATCH_SIZE):
            batch = full_nodes[start : start + _INSERT_BATCH_SIZE]
            edges[batch, : config.degree] = robust_prune(
                vectors, batch, edges[batch], config
            )
            edges[batch, config.degree :] = NO_NODE


def _find_unreachable_nodes(edges: np.ndarray, frontier: np.ndarray) -> np.ndarray:
    reached = np.zeros(len(edges) + 1, bool)
    reached[NO_NODE] = True
    while len(frontier):
        reached[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~reached[frontier]]
    return np.flatnonzero(~reached)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
