"""Test executor-side helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from markledger.llm import bloom
from markledger.llm.arrays import mix64, slice_by_size
from markledger.llm.frames import text_of
from markledger.llm.words import hash_lowercase_words, shingles
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00\u00a0 \n", max_size=30) | st.text("ab", min_size=15),
    min_size=1,
)


def hashes_are_one_to_one(hashes: list[int], values: list) -> bool:
    return len(hashes) == len(values) and len({*hashes}) == len({*values}) == len(
        {*zip(hashes, values)}
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_word_and_shingle_hashes_are_one_to_one(texts, width):
    words = hash_lowercase_words(
        pa.array(["not part of the slice", *texts], pa.string())[1:]
    )
    expected = [words_of(text) for text in texts]
    assert words.lengths.tolist() == [*map(len, expected)]
    assert hashes_are_one_to_one(
        words.values.tolist(), [word for row in expected for word in row]
    )

    ngrams = [
        tuple(row[i : i + width])
        for row in expected
        if row
        for i in range(max(len(row) - width + 1, 1))
    ]
    assert hashes_are_one_to_one(shingles(words, width).values.tolist(), ngrams)


@given(st.lists(st.integers(0, 300)))
def test_slices_cover_every_row_once(sizes):
    slices = list(slice_by_size(np.array(sizes, np.int32), 100))
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    assert all(sum(sizes[row_slice][1:]) < 100 for row_slice in slices)


def test_bloom_filter_has_no_false_negatives_when_saturated(spark, monkeypatch):
    hashes_df = spark.range(5000).select(F.xxhash64("id"))
    inserted = hashes_df.toArrow().column(0).to_numpy()
    absent = mix64(np.arange(100_000))
    assert (
        bloom.might_contain(bloom.broadcast_bloom_filter(hashes_df).value, absent).sum()
        < 10
    )

    monkeypatch.setattr(bloom, "MAX_CELLS", 128)
    cells = bloom.broadcast_bloom_filter(hashes_df).value
    assert len(cells) == 128 and bloom.might_contain(cells, inserted).all()


def test_invalid_utf8_bytes_are_replaced(spark):
    assert (
        spark.range(1).select(text_of(F.lit(b"a\xffb").cast("string"))).first()[0]
        == "a\ufffdb"
    )
