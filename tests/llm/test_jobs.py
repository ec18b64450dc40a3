"""Test the corpus jobs and pipeline on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tallyhaul.llm import __main__ as command_line
from tallyhaul.llm import jobs, sql
from tallyhaul.llm.corpus import read_table
from tallyhaul.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_simhash_components,
    reference_simhash,
    table,
)
from tests.support import to_multiset

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(sample_tables):
    return pd.read_parquet(f"{sample_tables}/documents.parquet")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_match_reference_sql(spark, sample_tables, texts):
    expected = duckdb.from_df(texts).query("documents", sql.EXACT_DUPLICATES)
    result_df = jobs.exact_duplicates(spark, sample_tables)
    assert (result_df.columns, to_multiset(result_df)) == (
        expected.columns,
        to_multiset(expected.fetchall()),
    )


def test_near_duplicates_match_brute_force(spark, sample_tables, texts):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in zip(texts.doc_id, texts.text)
    }
    components = reference_simhash_components(fingerprints.values(), 3)
    assert to_multiset(jobs.near_duplicates(spark, sample_tables)) == to_multiset(
        (
            doc_id,
            f"{simhash % 2**64:016x}",
            min(n for n in fingerprints if fingerprints[n] in components[simhash]),
        )
        for doc_id, simhash in fingerprints.items()
    )


def test_each_query_meets_recall_at_10_threshold(spark, sample_tables):
    vectors = (
        pd.read_parquet(f"{sample_tables}/embeddings.parquet")
        .set_index("vec_id")
        .embedding
    )
    result_pdf = jobs.nearest_neighbours(spark, sample_tables).toPandas()
    assert set(result_pdf.query_id) == {
        vec_id for vec_id in vectors.index if vec_id % 100 == 0
    }
    for query_id, neighbours_pdf in result_pdf.groupby("query_id"):
        distances = vectors.drop(query_id).map(
            lambda v: np.linalg.norm(v - vectors[query_id])
        )
        assert len(set(neighbours_pdf.vec_id) & set(distances.nsmallest(10).index)) >= 9


def test_every_page_is_archived(spark, sample_tables, tmp_path):
    pages_pdf = pd.read_parquet(f"{sample_tables}/pages.parquet")
    result_df = jobs.archive_pages(spark, sample_tables, tmp_path).select(
        "page_id", "payload_bytes"
    )
    assert to_multiset(result_df) == to_multiset(
        zip(pages_pdf.page_id, pages_pdf.html.str.encode("utf-8").map(len))
    )


def test_identifies_language_of_held_out_documents(spark, sample_tables, texts):
    result_pdf = jobs.document_languages(spark, sample_tables).toPandas().merge(texts)
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in result_pdf.doc_id
    ]
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98
    assert held_out_pdf.rejected.mean() <= 0.01


def test_documents_are_balanced_across_forty_shards(spark, sample_tables, texts):
    result_pdf = jobs.document_shards(spark, sample_tables).toPandas().merge(texts)
    assert list(result_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in result_pdf.text
    ]
    sizes = result_pdf.groupby("shard")["size"].sum()
    assert sizes.sum() == sum(len(text.encode()) + 16 for text in texts.text)
    assert list(sizes.index) == list(range(40)) and sizes.max() <= 1.01 * sizes.min()
    assert (result_pdf.groupby("text").shard.nunique() == 1).all()


def test_packed_sequences_have_low_padding_overhead(
    spark, sample_tables, texts, word_bpe
):
    result_pdf = jobs.packed_documents(spark, sample_tables).toPandas().merge(texts)
    assert result_pdf.length.sum() >= 0.99 * 4096 * result_pdf.sequence_id.nunique()
    for chunk in result_pdf.itertuples():
        ids = np.array(
            [*word_bpe[1].encode(chunk.text, add_special_tokens=False).ids, 2], "<u4"
        )
        chunk_token_ids = ids[chunk.start : chunk.start + chunk.length]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(ids),
            zlib.crc32(chunk_token_ids),
        )


def test_token_digests_match_reference_tokenizer(spark, sample_tables, texts, word_bpe):
    expected = []
    for doc_id, text in zip(texts.doc_id, texts.text):
        ids = word_bpe[1].encode(text, add_special_tokens=False).ids
        decoded = word_bpe[1].decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert to_multiset(jobs.token_digests(spark, sample_tables)) == to_multiset(
        expected
    )


def test_every_configured_url_rule_matches_pages(spark, sample_tables):
    result_df = jobs.url_verdicts(spark, sample_tables).select("rule", "verdict")
    rule_verdicts = {(host + path, verdict) for verdict, host, path in jobs.URL_RULES}
    assert set(to_multiset(result_df)) == rule_verdicts | {(None, "allow")}


def test_each_pipeline_stage_removes_expected_documents(spark, sample_tables, texts):
    original = " ".join(texts[texts.lang == "en"].text[:5])
    injected_texts = {
        -1: "12 345",
        -2: "привет мир",
        -3: original,
        -4: original,
        -5: f"{original} the",
    }
    injected_df = table(spark, injected_texts.items(), DOCUMENTS_DDL)
    docs_df = injected_df.unionByName(
        read_table(spark, sample_tables, "documents"), True
    )
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == injected_df.dtypes
        docs_df = materialize(stage(spark, docs_df, sample_tables))
        remaining_ids.append({row.doc_id for row in docs_df.select("doc_id").collect()})
    assert [ids & injected_texts.keys() for ids in remaining_ids] == [
        {-3, -4, -5},
        {-3, -5},
        {-5},
        {-5},
    ]
    assert (
        len(remaining_ids[-1]) >= 0.9 * texts.text.nunique()
        and remaining_ids[-1] == remaining_ids[-2]
    )


@pytest.mark.parametrize(
    ("stage", "small_ids"),
    [
        ("language_id", [None, None, 4, 4, 5, 5]),
        ("exact_dedup", [2, 3, None, None, 4, 5, 5]),
        ("near_dedup", [1, None, None, 4, 5, 5]),
        ("packing", [1, 2, 3, None, None, 4, 4, 5, 5]),
    ],
)
def test_each_pipeline_stage_handles_edge_case_rows(spark, stage, small_ids):
    docs_df = table(spark, [(*row, "en") for row in EDGE_CASE_DOCUMENTS], DOCUMENTS_DDL)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, "unused")
    if stage == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert not to_multiset(result_df) - to_multiset(docs_df)
    assert to_multiset(result_df.select("doc_id")) == to_multiset(
        zip([*small_ids, -(2**63), 2**63 - 1])
    )


def test_cli_writes_job_output(spark, sample_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["formatted_turns", "--source", sample_tables, "--output", str(tmp_path)]
    )
    turn_count = read_table(spark, sample_tables, "conversations").count()
    assert spark.read.parquet(str(tmp_path / "formatted_turns")).count() == turn_count


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENTS_DDL).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
