"""Test DataFrame helpers and brute-force reference implementations."""

import re
import string
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

# Column names the operators use internally. Added to every test DataFrame to expose collisions.
CONFLICTING_COLUMN_NAMES = (
    "address block bucket content count document fingerprint group hash identity kept name offset "
    "order page piece place position rank rejected repeat root row rule score shard slice slot"
).split()

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, "a text without an id"),
    (None, "another one without it, and longer"),
    (4, "a row that comes twice"),
    (4, "a row that comes twice"),
    (5, "one id with this text"),
    (5, "and also with quite a different one"),
    (-(2**63), "Ünïcödé 🚚 İΣ\x00 text"),
    (2**63 - 1, "very long " * 30_000),
]


def table(spark, rows, schema):
    """Build a three-partition DataFrame, adding any `CONFLICTING_COLUMN_NAMES` not in `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def to_signed_int64(bits):
    """Reinterpret an unsigned 64-bit integer as a signed Spark long."""
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    """Compute the SimHash of a text one bit at a time."""
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lowercase_map))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def reference_simhash_components(fingerprints, radius):
    """Find connected components by linking all fingerprint pairs within a Hamming radius."""
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )
