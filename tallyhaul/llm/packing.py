"""Shortest-pack-first packing of documents into training sequences (Krell et al., 2021).

Spark splits the documents into chunks and builds a histogram of chunk lengths. Packing patterns
are computed from that histogram, which has at most one row per possible length, and Spark then
joins them back to the chunks by rank.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhaul.llm.corpus import select_id_and_text
from tallyhaul.llm.ranks import join_by_rank
from tallyhaul.llm.tasks import Batches, BatchOutput, map_batches, split_batches, tuples
from tallyhaul.llm.transducer import ID_TYPE, Encoder
from tallyhaul.llm.vocabulary import Vocabulary
from tallyhaul.sources.scratch import materialize

SEQUENCE_LENGTH = 4096


class Pattern(NamedTuple):
    """A sequence layout as ordered (length, repeats) pairs, and how many sequences use it."""

    used: int
    lengths: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, num_sequences: int) -> "Pattern":
        """Return a pattern for `num_sequences` sequences with `repeats` more chunks of `length`."""
        used = self.used + length * repeats
        lengths = self.lengths
        if lengths and lengths[-1][0] == length:
            lengths, repeats = lengths[:-1], repeats + lengths[-1][1]
        return Pattern(used, (*lengths, (length, repeats)), num_sequences)


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks only if it exceeds `capacity`.

    Returns one row per chunk with `doc_id`, `start`, `length`, the document's `doc_tokens`, and
    `ids` as little-endian 32-bit integers. A null or empty text encodes to just `eos_id`. No row is
    truncated or dropped, even with a null or duplicate id. Other columns are ignored.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def encode_and_chunk(batches: Batches) -> Iterator[BatchOutput]:
        encoder = Encoder(broadcast.value)
        for batch in split_batches(batches, "text"):
            chunks = []
            for doc_id, text in tuples(batch):
                ids = b"".join([*encoder.encode(text), eos_bytes])
                for start in range(0, num_tokens := len(ids) // bytes_per_id, capacity):
                    chunk = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    chunks.append(
                        (doc_id, start, len(chunk) // bytes_per_id, num_tokens, chunk)
                    )
            yield chunks

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_id_and_text(documents), encode_and_chunk, schema)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, both from 0 without gaps.

    Requires `doc_id`, `start` and `length`, and preserves other columns. Equal-length chunks are
    assigned in order of id and start, and duplicate rows are packed separately. Raises ValueError
    if a length is null or not between 1 and `capacity`. Empty input returns no rows.
    """
    # Rank with a surrogate key and join the token ids back last, as they are most of the data.
    row_id = monotonically_increasing_id().alias("handle")
    payload = struct("*").alias("piece")
    staged = materialize(chunks.select("length", "doc_id", "start", row_id, payload))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    ranked = join_by_rank(
        staged.drop("piece"),
        [desc("length"), "doc_id", "start"],
        _compute_slots(shortest_pack_first(histogram, capacity)),
        ["first_sequence", "first_offset", "repeats"],
    )
    sequence_id = col("first_sequence") + call_function("div", "rank", "repeats")
    offset = col("first_offset") + col("rank") % col("repeats") * col("length")
    chunk = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    packed = staged.select("handle", "piece").join(ranked, "handle")
    return packed.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return padded `ids` per `sequence_id`, with `pieces` metadata to build attention masks."""
    chunk = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("pieces")
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack each chunk, longest first, into the shortest sequence, or a new one if it does not fit.

    Sequences that share a pattern are extended together, so the cost depends only on the capacity.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, assigned))
            if assigned < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        # No existing sequence has room, so fill each new one before opening the next.
        num_full, remainder = divmod(remaining, capacity // length)
        for repeats, num_sequences in (capacity // length, num_full), (remainder, 1):
            if repeats and num_sequences:
                heapq.heappush(
                    patterns, Pattern(0, (), 0).extended(length, repeats, num_sequences)
                )
    return sorted(patterns, reverse=True)


def _compute_slots(patterns: list[Pattern]) -> list[tuple]:
    """Return (count, first sequence, offset, repeats) per pattern and length, longest first."""
    slots, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.lengths:
            slots.append(
                (length, (repeats * pattern.sequences, first_sequence, offset, repeats))
            )
            offset += length * repeats
        first_sequence += pattern.sequences
    return [slot for _, slot in sorted(slots, reverse=True)]
