"""Jobs that each apply one corpus operator to a whole table with the default settings.

Where an operator's output is large, its job returns digests that can be used to compare runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    unhex,
)

from tallyhaul.llm import (
    bpe,
    capture_index,
    chat,
    language,
    neighbours,
    packing,
    url_filter,
    warc,
)
from tallyhaul.llm.corpus import document_key, read_table, encode_utf8
from tallyhaul.llm.exact_dedup import find_exact_duplicate_groups
from tallyhaul.llm.sharding import assign_shards
from tallyhaul.llm.simhash import find_near_duplicate_groups
from tallyhaul.llm.vocabulary import Vocabulary, load_vocabulary
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 40

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    (url_filter.ALLOW, "org", "/"),
    (url_filter.BLOCK, "example.org", "/es/"),
    (url_filter.BLOCK, "example.org", "/en/1"),
    (url_filter.ALLOW, "com", "/fr/"),
    (url_filter.BLOCK, "com", "/de/"),
)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, source, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def nearest_neighbours(
    spark: SparkSession, source: str, *, query_every: int = 100
) -> DataFrame:
    """Index all embeddings and find the ten nearest for each id divisible by `query_every`."""
    embeddings = read_table(spark, source, "embeddings")
    index = materialize(neighbours.build_index(embeddings))
    return neighbours.search_index(
        index, embeddings.where(col("vec_id") % query_every == 0)
    )


def archive_pages(spark: SparkSession, source: str, output: Output = None) -> DataFrame:
    """Write all pages to `archives`, save their `index`, and return each page's index entry."""
    folder = resolve_output_folder(spark, output)
    warc.write_archives(read_table(spark, source, "pages"), folder / "archives")
    capture_index.index_captures(spark, folder / "archives").write.parquet(
        (folder / "index").path
    )
    return capture_index.resolve_revisits(
        spark.read.parquet((folder / "index").path)
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
        "url_key",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One third are `held_out` for measuring accuracy."""
    documents = read_table(spark, source, "documents")
    predictions = language.identify_languages(
        documents, train_language_identifier(documents)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def train_language_identifier(documents: DataFrame) -> language.LanguageIdentifier:
    """Train a language identifier on the documents that are not held out."""
    return language.train_identifier(documents.where(~_is_held_out()))


def document_shards(
    spark: SparkSession, source: str, *, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts in the same shard.

    The sharding strategy (`law`) is "bytes". Changing the shard count requires a full repacking,
    so `grown_shard` is null.
    """
    text = encode_utf8("text")
    document_stats = read_table(spark, source, "documents").select(
        "doc_id",
        (length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("content"),
    )
    assignments = assign_shards(
        document_stats,
        group=col("content"),
        size=col("size"),
        order=col("doc_id"),
        shards=shards,
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_documents(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, without token ids."""
    chunks = build_document_chunks(read_table(spark, source, "documents"), tokenizer)
    return packing.pack_chunks(chunks.drop("ids"))


def build_document_chunks(
    documents: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize and chunk documents for packing, adding an `ids_crc32` checksum to each chunk."""
    chunks = packing.chunk_documents(
        documents, _vocabulary(tokenizer), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def formatted_turns(spark: SparkSession, source: str) -> DataFrame:
    """Format every conversation turn as text segments with loss flags."""
    return chat.format_turns(read_table(spark, source, "conversations"))


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute round-trip digests from the formatted text."""
    return chat.compute_round_trip_digests(chat.format_turns(turns))


def token_digests(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    return bpe.round_trip(
        read_table(spark, source, "documents"), _vocabulary(tokenizer)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page based on URL_RULES and the page's aliases."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(read_table(spark, source, "pages"), rules)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the id to keep, the duplicate group size and the text's SHA-256 for each document."""
    documents = read_table(spark, source, "documents")
    digests = documents.select(
        document_key(), sha2(encode_utf8("text"), 256).alias("text_sha256")
    )
    return lookup_join(
        digests, find_exact_duplicate_groups(documents), "document"
    ).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _vocabulary(path: str | None) -> Vocabulary:
    """Load the vocabulary from `path`, defaulting to TOKENIZER_FILE in $TOKENIZER_DIR."""
    return load_vocabulary(path or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
