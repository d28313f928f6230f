"""Test PPM and the unigram baseline against sequential, dictionary-based reference models."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from markledger.llm import sharded_counts
from markledger.llm.jobs import run_language_model_scores
from markledger.llm.ppm import ContextTrie, train_ppm
from markledger.llm.sharded_counts import score_documents, count_by_key
from markledger.llm.unigrams import train_unigrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_clashing_columns,
    words_of,
)


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.nodes = defaultdict(Counter)
        for text in texts:
            for context, byte in self.events(text):
                for start in range(order + 1):
                    self.nodes[context[start:]][byte] += 1
                    if self.nodes[context[start:]][byte] > 1:
                        break

    def events(self, text):
        data = (
            "\n" * self.order + "".join(f"{word} " for word in words_of(text)) + "\n"
        ).encode()
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def chance(self, context, byte):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: count
                for symbol, count in self.nodes[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return probability * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                probability *= len(counts) / 2 / sum(counts.values())
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def score(self, text):
        return sum(
            count * math.log10(self.chance(*event))
            for event, count in Counter(self.events(text)).items()
        )


def assert_scores(actual, train_texts, texts, order):
    ppm = ReferencePpm(train_texts, order)
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = counts.total()
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, freqs = actual[doc_id], [
            counts[token] for token in [*words_of(text), None]
        ]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in freqs
        )
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(freqs),
            sum(map(bool, freqs)),
            total,
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-9, abs=1e-9)
        assert row["score"] == pytest.approx(ppm.score(text), rel=1e-6)


def test_next_byte_probabilities_sum_to_one():
    data = (
        np.random.default_rng(1)
        .choice(np.frombuffer(b"aaabbcde", np.uint8), 400)
        .tobytes()
    )
    ngrams, counts = count_by_key(
        np.array(
            [int.from_bytes(data[i : i + 5], "little") for i in range(395)], np.uint64
        )
    )
    trie = ContextTrie(
        ngrams, counts, 4, crown=count_by_key(np.unique(ngrams >> 8) >> 8)
    )
    for context in (data[:4], data[50:54], b"zaaa", b"eeez", b"zzab"):
        candidates = np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
            np.uint64,
        )
        assert (10 ** trie.log10_chances(candidates)).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [3, 7])
def test_scores_are_independent_of_partitioning(spark, as_if_large, monkeypatch, order):
    for name, value in {"BLOCK_BYTES": 2000, "TASK_KEYS": 64, "ROW_KEYS": 16}.items():
        monkeypatch.setattr(sharded_counts, name, value)
    rng = random.Random(order)
    texts = [
        "".join(rng.choices("aaBbcé  \n", k=rng.randint(0, 400))) for _ in range(90)
    ] + ["unseen words"]
    train_df = documents(spark, texts[:60])
    models = [
        train_ppm(train_df, order, shards=37),
        train_unigrams(train_df, shards=300),
    ]
    assert_scores(
        collect_by_id(score_documents(documents(spark, texts), models)),
        texts[:60],
        dict(enumerate(texts)),
        order,
    )


def test_scores_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "a")]
    train_df = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS[::2]))
    docs = with_clashing_columns(documents(spark, rows))
    scores = (
        score_documents(docs, [train_unigrams(train_df), train_ppm(train_df)])
        .toArrow()
        .to_pylist()
    )
    assert len(scores) == len(rows)
    assert_scores(
        {row["doc_id"]: row for row in scores}, EDGE_CASE_TEXTS[::2], dict(rows), 5
    )


def test_duplicate_rows_exceeding_block_size_are_scored_once(
    spark, as_if_large, monkeypatch
):
    scored_row_counts = []
    original_score_blocks = sharded_counts._score_blocks

    def score_blocks_spy(texts, *args):
        scored_row_counts.append(texts.count())
        return original_score_blocks(texts, *args)

    monkeypatch.setattr(sharded_counts, "BLOCK_BYTES", 500)
    monkeypatch.setattr(sharded_counts, "_score_blocks", score_blocks_spy)
    rows = (
        [(1, "the same row")] * 300
        + [(None, None)] * 600
        + [(2, "a rare row")] * 2
        + [(3, "a long row " * 60)]
    )
    train_df = documents(spark, ["the row"])
    models = [train_unigrams(train_df), train_ppm(train_df)]
    scores = score_documents(documents(spark, rows), models).toArrow().to_pylist()
    assert scored_row_counts == [2, 3]
    assert Counter(row["doc_id"] for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert_scores({row["doc_id"]: row for row in scores}, ["the row"], dict(rows), 5)


def test_handles_empty_training_and_scoring_inputs(spark):
    models = [train_unigrams(documents(spark, [])), train_ppm(documents(spark, []))]
    assert score_documents(documents(spark, []), models).collect() == []
    row = score_documents(documents(spark, ["ab c"]), models).first()
    assert (row.n_known, row.train_tokens, row.coded_bytes, row.bits_per_byte) == (
        0,
        0,
        6,
        pytest.approx(8),
    )


def test_job_trains_on_90_percent_split_and_scores_all_documents(spark, data_root):
    actual = collect_by_id(run_language_model_scores(spark, str(data_root / "sf0.001")))
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    }
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    assert held_out == {doc_id for doc_id, row in actual.items() if row["held_out"]}
    assert_scores(
        actual,
        [text for doc_id, text in texts.items() if doc_id not in held_out],
        texts,
        5,
    )
