"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from markledger.definitions import read_sql
from markledger.llm import set_links
from markledger.llm.jobs import run_near_duplicate_groups
from markledger.llm.near_duplicates import (
    TensoredMinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    with_clashing_columns,
    words_of,
)


def reference_duplicate_groups(texts, settings):
    width = settings.shingle_words
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= settings.similarity_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = (
                group_ids
                if low == high
                else [low if group == high else group for group in group_ids]
            )
    return [
        (i, len(shingles[i]), group_ids[i], i == group_ids[i])
        for i in range(len(texts))
    ]


def make_duplicate_heavy_corpus():
    """Build a corpus that stresses near-duplicate grouping.

    It contains a large cluster straddling the similarity threshold, documents with a shared passage,
    a long chain of successive edits, and many exact duplicates.
    """
    rng = random.Random(6)
    base = random_words(rng, 120)
    passage = random_words(rng, 90)
    texts = [
        replace_random_words(rng, base, rng.randint(0, 7))[: 120 - i % 5 * (i % 7 == 0)]
        for i in range(260)
    ]
    texts += [replace_random_words(rng, words, 1) for words in rng.sample(texts, 60)]
    overlapping = [passage + random_words(rng, rng.randint(4, 40)) for _ in range(150)]
    texts += (
        overlapping
        + [replace_random_words(rng, words, 1) for words in overlapping[:30]]
        + [random_words(rng, 100)]
    )
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [random_words(rng, 30)] * 200
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("block_members", [16, 512])
def test_large_groups_match_reference(spark, as_if_large, monkeypatch, block_members):
    monkeypatch.setattr(set_links, "BLOCK_MEMBERS", block_members)
    texts = make_duplicate_heavy_corpus()
    settings = TensoredMinHash(3, 85)
    assert_same_rows(
        near_duplicate_groups(documents(spark, texts), settings).collect(),
        reference_duplicate_groups(texts, settings),
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_words(random.Random(7), 104)
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT + " more", "two\nwords", "É", "é"]
    texts += [" ".join(part) for part in (words, words[:84], words[21:])]
    expected = reference_duplicate_groups(texts, TensoredMinHash())
    assert [is_kept for *_, is_kept in expected[-7:]] == [
        False,
        False,
        True,
        True,
        True,
        False,
        True,
    ]

    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (3, "a"), (None, "a")])
    )
    assert_same_rows(
        near_duplicate_groups(docs).collect(),
        [*expected, expected[3], (None, 1, None, True)],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (9, "a b"),
        (9, "a b"),
        (3, None),
        (4, None),
        (None, "a b"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(deduped.select("doc_id", "text").collect(), [rows[1], *rows[5:]])


def test_texts_with_same_id_are_grouped_independently(spark):
    rng = random.Random(9)
    first, second, third, fourth = (" ".join(random_words(rng, 60)) for _ in range(4))
    rows = [
        (1, first),
        (2, second),
        (7, f"{first} x"),
        (7, f"{second} x"),
        (7, third),
        (8, fourth),
        (8, f"{fourth} x"),
    ]
    groups = near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups.collect(), [(1, 1), (2, 2), (7, 1), (7, 2), (7, 7), (8, 8), (8, 8)]
    )
    deduped = [
        (doc_id, text.removesuffix(" x"))
        for doc_id, text in drop_near_duplicates(documents(spark, rows)).collect()
    ]
    assert_same_rows(deduped, [(1, first), (2, second), (7, third), (8, fourth)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_half_key_collision_rate_matches_theory():
    settings = TensoredMinHash(shingle_words=1)
    rng = random.Random(5)
    assert settings.collection_size == 21
    unions = [
        [f"{i}-{word}" for i, word in enumerate(random_words(rng, 50))]
        for _ in range(2000)
    ]
    texts = pa.array(
        [" ".join(part) for words in unions for part in (words[:45], words[5:])]
    )
    keys = settings.half_keys(settings.shingle_sets(texts)).values.reshape(
        len(unions), 2, -1
    )
    collision_counts = (keys[:, 0] == keys[:, 1]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(42 * 0.8**3, rel=0.02)
    assert np.var(collision_counts) == pytest.approx(
        42 * 0.8**3 * (1 - 0.8**3), rel=0.15
    )


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert assert_matches_sql(
        run_near_duplicate_groups(spark, str(data_dir)),
        read_sql("near_duplicate_groups"),
        data_dir,
    )
