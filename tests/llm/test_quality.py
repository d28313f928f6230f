"""Test the quality classifier against reference formulas and on held-out documents."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from markledger.llm.jobs import run_quality_scores
from markledger.llm.quality import (
    VARIANCE_FLOOR,
    Shrinkage,
    filter_by_quality,
    quality_score,
    train_quality_model,
)
from markledger.llm.text_statistics import STATISTICS, text_statistics
from markledger.sources.inline import inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return inline_table(spark, rows, "doc_id bigint, quality int").coalesce(2)


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array(["end", "End BUY!! BUY!! | 42\nnow.", "", None]))
    sizes = [6, 20 / 6, 3]
    ratios = [
        7 / 25,
        2 / 25,
        5 / 25,
        3 / 6,
        2 / 6,
        2 / 6,
        3 / 6,
        1 / 6,
        1 / 6,
        1 / 6,
        0,
    ]
    expected = [
        *map(math.log1p, sizes),
        *(math.asin(math.sqrt(ratio)) for ratio in ratios),
    ]
    assert dict(zip(STATISTICS, actual[1], strict=True)) == pytest.approx(
        dict(zip(STATISTICS, expected))
    )
    assert not actual[2:].any()


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark, as_if_large):
    rng = random.Random(2)
    labels = np.array([i % 3 > 0 for i in range(150)], int)
    texts = [
        " ".join(
            word.upper() if rng.random() < 0.3 - 0.1 * label else word
            for word in random_words(rng, 30)
        )
        for label in labels
    ]
    ignored = [(150, None), (151, 2), (152, 0), (152, 1), (None, 1), (999, 0), (0, 0)]
    docs = with_clashing_columns(documents(spark, [*texts, "a", "b", "c"]))
    model = train_quality_model(
        docs,
        make_labels_df(spark, [*enumerate(labels.tolist()), *ignored]),
        Shrinkage(0.25, 0.2),
    )

    features = text_statistics(pa.array(texts))
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in features_by_class
    ) / len(texts)
    variances = np.diag(np.maximum(features.var(axis=0), VARIANCE_FLOOR))
    densities = []
    for rows in features_by_class:
        covariance = (
            0.8 * (0.75 * np.cov(rows.T, bias=True) + 0.25 * pooled_cov)
            + 0.2 * variances
        )
        centred = features - rows.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(rows) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    actual = collect_by_id(docs.withColumn("score", quality_score("text", model)))
    assert [actual[doc_id]["score"] for doc_id in range(150)] == pytest.approx(
        densities[1] / sum(densities), abs=1e-8
    )


def test_trains_on_and_scores_edge_case_texts(spark):
    docs = with_clashing_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "a")])
    )
    model = train_quality_model(
        docs,
        make_labels_df(spark, [(i, int(i > 2)) for i in range(len(EDGE_CASE_TEXTS))]),
    )
    scores = [score for (score,) in docs.select(quality_score("text", model)).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[-1] == scores[-2]
    filtered = filter_by_quality(docs, model)
    assert (
        filtered.dtypes == docs.dtypes
        and filtered.count() == sum(score >= 0.7 for score in scores) > 0
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["some words", "OTHER!!", None])
    model = train_quality_model(docs, make_labels_df(spark, labels))
    assert [
        actual for (actual,) in docs.select(quality_score("text", model)).collect()
    ] == pytest.approx([score] * 3)
    assert filter_by_quality(docs, model).count() == 3


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        filter_by_quality(
            docs, train_quality_model(docs, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_job_classifies_held_out_documents_accurately(spark, data_root):
    actual = collect_by_id(run_quality_scores(spark, str(data_root / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual.values())
    labels = [
        row
        for row in read_sample_rows(data_root / "sf0.1", "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        is_correct = [
            actual[row["doc_id"]]["predicted"] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert len(is_correct) > 100 and np.mean(is_correct) > 0.98
