"""Four-stage pipeline from raw documents to the token ids of packed training sequences.

Each stage consumes the full output of the previous one. All but the last only filter rows and
preserve any extra input columns. Every stage processes text of any length without truncation,
treats null text as empty, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.llm import exact_dedup, jobs, language, packing, simhash
from tallyhaul.llm.corpus import read_table
from tallyhaul.sources.scratch import StageMaterializer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the document labels and drop texts in unknown languages.

    Texts with no letters are also dropped. Filtering depends only on the text, so rows with a null
    id or label can pass, and duplicate rows are kept or dropped together. If there are no labels,
    all texts that contain letters are kept.
    """
    return language.drop_rejected(docs, jobs.train_language_identifier(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    Null ids rank last, and duplicate rows collapse to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Clusters link SimHash fingerprints within a Hamming distance of 3. Texts with no words count as
    duplicates of each other. Null ids rank last, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, radius=3)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of `ids` a position in a 4096-token sequence.

    Every row is packed, even if its id is null or duplicated. Empty text yields only the end token.
    `packing.assemble_sequences` turns the result into one padded row per sequence.
    """
    return packing.pack_chunks(jobs.build_document_chunks(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = StageMaterializer()
    for _, stage in STAGES:
        docs = materializer.advance(stage(spark, docs, sf_dir))
    return docs
