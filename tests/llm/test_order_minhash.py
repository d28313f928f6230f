"""Test Order MinHash fingerprints against a reference implementation and texts with known edit counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from markledger.llm.arrays import mix64
from markledger.llm.order_minhash import (
    OrderMinHash,
    fingerprint,
    fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    random_words,
    with_clashing_columns,
)

WORDS = random_words(random.Random(1), 1500)


def reference_signature(settings: OrderMinHash, text: str) -> str:
    kmers = settings.kmers(text)
    counts = Counter()
    occurrences = []
    for kmer in kmers:
        occurrences.append(counts[kmer])
        counts[kmer] += 1
    occurrence_hashes = mix64(kmers + np.array(occurrences, np.uint64)).astype(
        np.uint32
    )
    parts = []
    for multiplier in settings.multipliers:
        part = np.zeros(1, np.uint64)
        for position in sorted(
            np.argsort(occurrence_hashes * multiplier, kind="stable")[
                : settings.tuple_size
            ]
        ):
            part = mix64(part + kmers[position])
        parts.append(f"{int(part[0]) % 2**32:08x}")
    return "".join(parts)


@pytest.mark.parametrize(
    "settings", [OrderMinHash(), OrderMinHash(1, 3, 5, seed=9), OrderMinHash(4, 1, 7)]
)
def test_fingerprints_match_reference(settings):
    for text in [
        "",
        "a",
        "abab" * 40,
        " ".join(WORDS),
        " ".join(WORDS)[:4090],
        "é😀" * 3000,
    ]:
        assert settings.of_text(text) == reference_signature(settings, text)


def similarity_to_base_words(spark, texts, settings):
    pairs = documents(spark, texts).withColumn(
        "both", fingerprints("text", F.lit(" ".join(WORDS)), settings=settings)
    )
    similarity_col = fingerprint_similarity(F.col("both")[0], F.col("both")[1])
    return [
        similarity
        for _, similarity in sorted(pairs.select("doc_id", similarity_col).collect())
    ]


def test_similarity_decreases_with_edit_count(spark):
    texts = [
        " ".join(replace_random_words(random.Random(2), WORDS, edits))
        for edits in (0, 30, 150, 450, 1500)
    ]
    similarities = similarity_to_base_words(spark, texts, OrderMinHash(parts=256))
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.01


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    texts = [" ".join(WORDS[750:] + WORDS[:750]), " ".join(WORDS * 2)]
    assert similarity_to_base_words(
        spark, texts, OrderMinHash(tuple_size=1, parts=256)
    ) == pytest.approx([1, 0.5], abs=0.1)
    assert similarity_to_base_words(
        spark, texts, OrderMinHash(parts=256)
    ) == pytest.approx([0.5, 0.25], abs=0.1)


def test_distinct_edge_case_texts_have_distinct_fingerprints(spark):
    actual = collect_by_id(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)).withColumn(
            "print", fingerprint("text")
        )
    )
    signatures = [actual[doc_id]["print"] for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert signatures == [
        OrderMinHash().of_text(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert len(set(signatures)) == len({text or "" for text in EDGE_CASE_TEXTS})


def test_handles_empty_input_and_null_fingerprints(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
    assert (
        documents(spark, [None])
        .select(fingerprint_similarity(fingerprint("text"), "text"))
        .first()[0]
        is None
    )
