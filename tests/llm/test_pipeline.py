"""Test the corpus pipeline stages, feeding each the output of the previous stage."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from markledger.llm.jobs import BYTE_TOKENIZER, read_table, tokenizer_path
from markledger.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_expected_injected_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    high_quality_ids = [
        row["doc_id"] for row in read_sample_rows(data_dir, "labels") if row["quality"]
    ]
    words = " ".join(texts[doc_id] for doc_id in high_quality_ids).split(" ")[::-1]
    clean_text = " ".join(words[:400])
    other_text = " ".join(words[2000:2400])
    # Inject synthetic low-quality, duplicate and contaminated documents into the sample.
    injected = {
        1000: clean_text,
        1001: "!! ".join(words[400:440] * 9).upper(),
        1002: clean_text,
        1003: clean_text + " and more",
        1004: f"{other_text}\n{read_sample_rows(data_dir, 'benchmark')[0]['text']}",
    }
    docs = read_table(spark, str(data_dir), "documents")
    docs = docs.unionByName(
        documents(spark, injected.items()), allowMissingColumns=True
    )
    input_dtypes, output_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(data_dir)), name)
        output_ids.append({row.doc_id for row in docs.select("doc_id").collect()})

    assert [ids & injected.keys() for ids in output_ids] == [
        {1000, 1002, 1003, 1004},
        {1000, 1004},
        {1000},
        {1000},
    ]
    assert (
        set(high_quality_ids) <= output_ids[0]
        and output_ids[0] > output_ids[1] > output_ids[2] == output_ids[3]
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    for row in docs.collect():
        assert (
            row.round_trips
            and row.token_ids == tokenizer.encode((texts | injected)[row.doc_id]).ids
        )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("near_dedup", 2), ("decontamination", 0), ("bpe_encoding", 0)],
)
def test_downstream_stages_handle_edge_case_rows(spark, data_root, name, dropped):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "a")]
    actual = STAGES[name](
        spark, with_clashing_columns(documents(spark, rows)), str(data_root / "sf0.001")
    )
    assert [row["row"] for row in actual.collect()] == ["row"] * (len(rows) - dropped)


def test_quality_stage_filters_edge_case_rows_by_text_only(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs_with_ids = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_ids = docs_with_ids.union(
        documents(spark, enumerate(EDGE_CASE_TEXTS, 1000))
    )
    docs = with_clashing_columns(
        docs_with_ids.union(docs_with_ids.withColumn("doc_id", F.lit(None)))
    )
    actual = STAGES["quality_classifier"](spark, docs, data_dir).collect()
    with_id, without_id = (
        [row.text for row in actual if (row.doc_id is None) == is_null]
        for is_null in (False, True)
    )
    assert with_id and sorted(with_id, key=str) == sorted(without_id, key=str)


def test_empty_input_returns_no_rows(spark, data_root, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, str(data_root / "sf0.001"), table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in encoded.columns and encoded.collect() == []
