"""Normalization and fuzzy matching of codes and names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin, Greek and Cyrillic letters, and letters with a stroke, to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, (*range(0x00C0, 0x0500), *range(0x1E00, 0x2000)))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
} | {"đ": "d", "ħ": "h", "ł": "l", "ø": "o"}


def caseless_key(code: Column) -> Column:
    """Lowercase and trim trailing spaces, matching how a case-insensitive database compares keys."""
    return F.lower(F.rtrim(code))


def plain_key(code: Column) -> Column:
    """Lowercase and trim leading and trailing spaces."""
    return F.lower(F.trim(code))


def name_words(name: Column) -> Column:
    """Split a name into sorted words, ignoring case, accents and punctuation, so "Ørn, Zoë" equals "zoe orn"."""
    lowercased = F.replace(F.lower(name), F.lit("ß"), F.lit("ss"))
    unaccented = F.translate(
        lowercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    normalized = F.regexp_replace(unaccented, r"[\p{Mn}'’]", "")
    return F.sort_array(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def normalize_code(code: Column) -> Column:
    """Lowercase a code and remove non-alphanumeric characters."""
    return F.regexp_replace(F.lower(code), r"[^\p{L}\p{N}]", "")


def typo_hashes(text: Column, min_length: int) -> Column:
    """Hash a string and each of its single-character deletion variants.

    Strings that differ by one deletion, substitution or adjacent transposition share a hash. False positives
    are possible and can be filtered with ``is_within_one_edit``. A string shorter than ``min_length`` gets
    no deletion variants, because they would match too many other strings.
    """

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(F.overlay(text, F.lit(""), position, 1))

    # Deleting at the position past the last character yields the original string.
    end = F.length(text) + 1
    return F.array_distinct(
        F.transform(
            F.sequence(F.when(end > min_length, 1).otherwise(end), end), hash_deletion
        )
    )


def name_typo_hashes(words: Column, min_length: int) -> Column:
    """Compute ``typo_hashes`` for a name, allowing one misspelled word and ignoring word order."""
    name_hash = F.aggregate(
        words, F.lit(0).cast("long"), lambda acc, word: acc.bitwiseXOR(F.xxhash64(word))
    )

    def hash_variants(word: Column) -> Column:
        other_words_hash = name_hash.bitwiseXOR(F.xxhash64(word))
        return F.transform(
            typo_hashes(word, min_length),
            lambda typo_hash: other_words_hash.bitwiseXOR(typo_hash),
        )

    return F.array_distinct(F.flatten(F.transform(words, hash_variants)))


def is_within_one_edit(left: Column, right: Column) -> Column:
    """Check whether two strings differ by at most one insertion, deletion, substitution or adjacent transposition."""

    def is_transposed(position: Column) -> Column:
        return (
            F.overlay(left, F.reverse(F.substring(left, position, 2)), position)
            == right
        )

    return (F.levenshtein(left, right, 1) >= 0) | F.exists(
        F.sequence(F.lit(1), F.length(left) + 1), is_transposed
    )
