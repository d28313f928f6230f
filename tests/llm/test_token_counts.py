"""Test prefix token counts against encoding every prefix with SentencePiece."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from markledger.llm.jobs import PIECE_TOKENIZER, run_token_budgets, tokenizer_path
from markledger.llm.token_counts import (
    PieceVocabulary,
    PrefixCounter,
    longest_prefix_within,
    tokens_in_prefix,
    with_prefix_counts,
    with_token_budget,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return PrefixCounter(vocabulary)


@pytest.fixture(scope="module")
def count():
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))
    return lambda text: len(tokenizer.encode(text))


@given(
    st.lists(
        st.text(max_size=5)
        | st.text("aeinrst", max_size=12)
        | st.text(" ▁=-\n", max_size=40),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=500)
def test_prefix_counts_match_sentencepiece(counter, count, parts):
    text = "".join(parts)
    assert counter.counts(text).tolist() == [
        count(text[:end]) for end in range(len(text) + 1)
    ]


@pytest.mark.parametrize("character", " a=*.-0")
def test_prefix_counts_handle_merge_ties_in_repeated_characters(
    counter, count, character
):
    text = character * 100 + "x"
    assert counter.counts(text).tolist() == [
        count(text[:end]) for end in range(len(text) + 1)
    ]


def test_batched_prefix_counts_match_sentencepiece(counter, vocabulary, count):
    rng = random.Random(8)
    parts = [
        *sorted(vocabulary.pieces),
        *["  ", "▁", "=====", "\n", "\0", "\U00020000"] * 500,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    prefix_counts = counter.tables(pa.array(texts))
    for i, text in enumerate(texts):
        assert prefix_counts[i].tolist() == [
            count(text[:end]) for end in range(len(text) + 1)
        ]


def test_prefix_counts_handle_very_long_word_among_short_words(counter, count):
    rng = random.Random(9)
    text = "".join(rng.choices("aeinrst ", k=9_000) + rng.choices("aeinrst", k=50_000))
    prefix_ends = [*range(0, len(text), 2_999), len(text)]
    assert counter.counts(text)[prefix_ends].tolist() == [
        count(text[:end]) for end in prefix_ends
    ]


def test_precomputed_counts_support_lookups_without_tokenizer(spark, vocabulary, count):
    text = "An extraordinary  understanding 😀 of it"
    counts = [count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)

    counts_df = with_prefix_counts(documents(spark, [text, None]), vocabulary).orderBy(
        "doc_id"
    )
    length_cols = [
        longest_prefix_within("prefix_tokens", budget) for budget in range(-1, 10)
    ]
    token_count_cols = [
        tokens_in_prefix("prefix_tokens", chars) for chars in (-5, 12, 1000)
    ]
    expected_lengths = [
        max((end for end, n in enumerate(counts) if n <= budget), default=None)
        for budget in range(-1, 10)
    ]
    assert [
        list(row) for row in counts_df.select(*length_cols, *token_count_cols).collect()
    ] == [
        [*expected_lengths, 0, counts[12], counts[-1]],
        [None, *[0] * 13],
    ]


def test_token_budget_counts_and_truncates_edge_case_texts(spark, vocabulary, count):
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS)
    ).withColumnRenamed("size", "n_tokens")
    rows_by_id = collect_by_id(with_token_budget(docs_df, vocabulary, 7))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        row, text = rows_by_id[doc_id], text or ""
        assert (row["n_tokens"], row["over_limit"], row["row"]) == (
            count(text),
            count(text) > 7,
            "row",
        )
        assert row["fitting_text"] == text[: row["fitting_chars"]]
        assert row["fitting_tokens"] == count(row["fitting_text"]) <= 7
        assert all(
            count(text[:end]) > 7
            for end in range(row["fitting_chars"] + 1, min(len(text), 200) + 1)
        )


def test_token_budget_handles_empty_input(spark, vocabulary):
    assert with_token_budget(documents(spark, []), vocabulary, 0).collect() == []


def test_token_budget_job_matches_sentencepiece(spark, data_root, count):
    rows_by_id = collect_by_id(run_token_budgets(spark, str(data_root / "sf0.001")))
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    }
    assert {
        doc_id: (row["n_bytes"], row["n_tokens"], row["over_limit"])
        for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in texts.items()
    }
