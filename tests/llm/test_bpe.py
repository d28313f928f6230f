"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from markledger.llm import bpe, merging
from markledger.llm.jobs import BYTE_TOKENIZER, run_token_round_trip, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteVocabulary.load(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary, bpe.word_patterns())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("aa", "a"): 3}
    assert merging.merge_symbols("abc", ranks) == ["a", "bc"]
    assert merging.merge_symbols("aaaaa", ranks) == ["aa", "aaa"]
    assert merging.merge_symbols("", ranks) == []


TOKENS = ["a", "b", "aa", "ab", "ba", "bb", "aaa", "aab", "aba", "bab", "abab"]
PAIRS = [(left, right) for left in TOKENS for right in TOKENS if left + right in TOKENS]


@given(
    st.lists(st.text("ab", max_size=15), min_size=1),
    st.lists(st.sampled_from(PAIRS), unique=True),
)
@settings(deadline=None)
def test_vectorized_merge_matches_per_word_merge_for_any_ranks(words, pairs):
    rules = merging.MergeRules(
        [tuple(map(TOKENS.index, (*pair, "".join(pair)))) for pair in pairs],
        len(TOKENS),
    )
    padded = np.array(
        [
            [*map(TOKENS.index, word), *[merging.EMPTY_SLOT] * (16 - len(word))]
            for word in words
        ]
    )
    merged = [
        [TOKENS[i] for i in row if i != merging.EMPTY_SLOT]
        for row in merging.merge_rows(padded, rules)
    ]
    assert merged == [
        merging.merge_symbols(word, {pair: rank for rank, pair in enumerate(pairs)})
        for word in words
    ]


def test_batch_encoding_matches_library(encoder, library):
    rng = random.Random(10)
    parts = [
        *library.decode_batch([[i] for i in range(50_000)]),
        *["=" * 9, "  ", "'s", "<|endoftext|>"] * 500,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    texts += [text.replace(" ", "") for text in texts[:1000]]
    expected = [
        encoded.ids for encoded in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(merging, "MEMO_ENTRIES", 3)
    cache = merging.BoundedCache(str.upper)
    assert [cache[word] for word in [*"abcdef", "g" * 100]] == [*"ABCDEF", "G" * 100]
    assert set(cache) == set("def")


@given(
    st.lists(
        st.text(max_size=8)
        | st.sampled_from([" ", "  ", "\n", "'s", "'", "the", "1", "<|endoftext|>"])
    )
)
@settings(deadline=None, max_examples=500)
def test_encoding_matches_library_for_arbitrary_text(encoder, library, parts):
    text = "".join(parts)
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_character_classes_match_library_across_unicode_planes(encoder, library):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 23) if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f"{chr(cp)}'s " for cp in code_points)
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    columns = {
        "decoded": bpe.decode("ids", vocabulary),
        "checked": bpe.encode_and_verify("text", vocabulary),
    }
    actual = collect_by_id(docs.withColumns(columns))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (
            actual[doc_id]["ids"]
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert actual[doc_id]["decoded"] == (text or "")
        assert actual[doc_id]["checked"] == {
            "token_ids": actual[doc_id]["ids"],
            "round_trips": True,
        }


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(
    spark, vocabulary, library
):
    id_lists = [[47249], [47249, 222, 50256, 64], [64, 99_999, 65], [127, 127, 102], []]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [64, None, -1, 65], None]], "ids array<int>"
    ).coalesce(1)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for (text,) in df.select(bpe.decode("ids", vocabulary)).collect()] == [
        *expected,
        "ab",
        "",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        documents(spark, [])
        .select(bpe.decode(bpe.encode("text", vocabulary), vocabulary))
        .collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteVocabulary.load(tokenizer_path("word_bpe_49k.json"))


def test_job_checksums_match_library(spark, data_root, library):
    actual = collect_by_id(run_token_round_trip(spark, str(data_root / "sf0.001")))
    for row in read_sample_rows(data_root / "sf0.001", "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        assert actual.pop(row["doc_id"]) == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
    assert not actual
