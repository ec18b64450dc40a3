"""Encode documents to BPE token ids and decode them back to text, without a shuffle.

The vocabulary is broadcast, since it is only a few megabytes regardless of corpus size. Each task
streams its rows through the encoder or decoder from `transducer`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhaul.llm.corpus import select_id_and_text
from tallyhaul.llm.tasks import Batches, BatchOutput, map_batches, split_batches
from tallyhaul.llm.transducer import ID_TYPE, Decoder, Encoder
from tallyhaul.llm.vocabulary import Vocabulary

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and `ids`. No special tokens are added.

    Null or empty text yields an empty array. Null and duplicate document ids pass through
    unchanged, other columns are ignored, and empty input returns an empty result.
    """
    vocab_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    return map_batches(
        select_id_and_text(docs_df), partial(_encode, vocab_bc), _ENCODED_SCHEMA
    )


def decode_documents(
    encoded_df: DataFrame, vocabulary: Vocabulary, *, restore_bytes: bool = False
) -> DataFrame:
    """Decode each row's token ids and return `doc_id`, `ids` and the decoded `text`.

    Special tokens are rendered as text, and null or unknown ids are skipped. A null array decodes
    to an empty string. See `Decoder` for `restore_bytes`.
    """
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    typed_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_batches(
        typed_df, partial(_decode, vocab_bc, restore_bytes), _DECODED_SCHEMA
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode documents in a single pass, to check what a vocabulary preserves."""
    vocab_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(batches: Batches) -> Iterator[BatchOutput]:
        return _decode(
            vocab_bc, False, map(pa.record_batch, _encode(vocab_bc, batches))
        )

    return map_batches(select_id_and_text(docs_df), encode_and_decode, _DECODED_SCHEMA)


def _encode(vocabulary: Broadcast, batches: Batches) -> Iterator[BatchOutput]:
    encoder = Encoder(vocabulary.value)
    for batch in split_batches(batches, "text"):
        encoded = [b"".join(encoder.encode(text)) for text in batch["text"].to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // ID_TYPE.itemsize
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), ID_TYPE)
        )
        yield {"doc_id": batch["doc_id"], "ids": ids}


def _decode(
    vocabulary: Broadcast, restore_bytes: bool, batches: Batches
) -> Iterator[BatchOutput]:
    decoder = Decoder(vocabulary.value, restore_bytes)
    for batch in split_batches(batches, "ids"):
        offsets = batch["ids"].offsets.to_numpy()
        ids = batch["ids"].values[offsets[0] : offsets[-1]].fill_null(-1).to_numpy()
        texts = [
            "".join(decoder.decode(row))
            for row in np.split(ids, offsets[1:-1] - offsets[0])
        ]
        yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": texts}
