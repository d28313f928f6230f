"""Fuzzy matching of learner records whose codes differ by one edit or a suffix and whose names are within one edit.

Sequential codes each have dozens of near neighbours, so a common name can match one of them by chance.
Each verified pair is therefore scored by the expected number of chance matches for its code and name.

An *identity* is a distinct (``code_key``, ``name_key``) pair, identified by its lowest record number. The neighbour
search explodes each identity into a dozen or more rows, so it shuffles only numeric values. ``code_no``, a code's
lowest identity, is the surrogate key for that code, and strings are joined back for the few remaining candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.functions.text import (
    normalize_code,
    name_typo_hashes,
    typo_hashes,
    is_within_one_edit,
)
from markledger.operators.groups import repartition_unless_skewed, with_group_totals
from markledger.operators.joins import HotKeys, lookup
from markledger.sources.scratch import materialize

# Minimum word and code lengths for fuzzy matching.
MIN_WORD_LENGTH = 5
MIN_CODE_LENGTH = 6
# Matches a separator followed by three or more letters at the end of a numbered code.
CODE_SUFFIX_PATTERN = r"(?<=\p{N}\p{L}?)[^\p{L}\p{N}]+\p{L}{3,} *\z"

# Prior probability that a record is a mistyped duplicate.
TYPO_RATE = 0.003
MIN_MATCH_SCORE = 0.5
# Pseudo-count used in place of zero, and the minimum denominator for name frequencies.
_UNSEEN = 0.1
_MIN_POPULATION = 1000

_MATCH_KEYS = ["code_key", "name_key"]


def similar_code_links(records: DataFrame, results: DataFrame) -> DataFrame:
    """Return links as ``record_no``, ``anchor_no`` and ``match_score``, the probability of a true match."""
    complete_records = records.dropna(subset=_MATCH_KEYS)
    stem = normalize_code(F.regexp_replace("learner_code", CODE_SUFFIX_PATTERN, ""))
    hot_keys = HotKeys(records, "code_key")
    identities = repartition_unless_skewed(
        complete_records, "code_key", hot_keys
    ).groupBy(*_MATCH_KEYS)
    identities = identities.agg(
        F.min("record_no").alias("identity"), F.min(stem).alias("stem")
    )
    identities = with_group_totals(
        identities, ["code_key"], {"code_no": F.min("identity")}, hot_keys
    )
    identities = materialize(identities, "identities")

    neighbours = materialize(_find_code_neighbours(identities), "code-neighbours")
    pairs = materialize(
        _score_and_filter_pairs(
            _verify_candidate_pairs(identities, neighbours), identities, neighbours
        ),
        "similar-codes",
    )

    matched_ids = pairs.select(
        F.explode(F.array("record_no", "anchor_no")).alias("identity")
    )
    matched_learners = complete_records.join(
        identities.join(matched_ids, "identity", "left_semi"), _MATCH_KEYS
    ).select("learner_id", "identity")
    assessments_taken = lookup(
        results, materialize(matched_learners, "involved"), "learner_id"
    ).select("identity", "assessment_id")
    same_assessment_pairs = pairs.join(
        assessments_taken.toDF("record_no", "assessment_id"), "record_no"
    ).join(
        assessments_taken.toDF("anchor_no", "assessment_id"),
        ["anchor_no", "assessment_id"],
        "left_semi",
    )
    return pairs.join(same_assessment_pairs, ["record_no", "anchor_no"], "left_anti")


def _with_other_codes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose ``key`` group contains more than one code, and add the group size as ``sharers``."""
    group_aggs = {
        "sharers": F.count("*"),
        "first_code": F.min("code_no"),
        "last_code": F.max("code_no"),
    }
    rows_with_totals = with_group_totals(rows, key, group_aggs)
    return rows_with_totals.where(F.col("first_code") != F.col("last_code")).drop(
        "first_code", "last_code"
    )


def _find_code_neighbours(identities: DataFrame) -> DataFrame:
    """Return the ``code_hashes`` each identity shares with other codes, and its count of ``neighbours`` across them."""
    code_hash = F.explode(typo_hashes(F.col("stem"), MIN_CODE_LENGTH)).alias(
        "code_hash"
    )
    shared_hashes = _with_other_codes(
        identities.select("identity", "code_no", code_hash), ["code_hash"]
    )
    return (
        repartition_unless_skewed(
            shared_hashes, "identity", HotKeys(identities, "identity")
        )
        .groupBy("identity")
        .agg(
            F.collect_list("code_hash").alias("code_hashes"),
            F.sum(F.col("sharers") - 1).alias("neighbours"),
        )
    )


def _verify_candidate_pairs(identities: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return identity pairs (``a``, ``b``) that share a code hash and a name hash and pass the edit distance checks.

    Blocks stay small because identities sharing both hashes are within one character of a common string in each field.
    """
    candidates = materialize(
        lookup(identities, neighbours.drop("neighbours"), "identity"), "near-codes"
    )
    words = F.split("name_key", " ")
    by_code = candidates.withColumn("code_hash", F.explode("code_hashes"))
    # A single edit leaves the other words intact, so only generate typo hashes for names that share a word.
    by_word = by_code.withColumn(
        "word", F.explode(F.when(F.size(words) > 1, words).otherwise(F.lit([""])))
    )
    by_word = by_word.select(
        "identity", "code_no", "code_hash", F.xxhash64("word").alias("word_hash")
    )
    word_matches = (
        _with_other_codes(by_word, ["code_hash", "word_hash"])
        .select("identity", "code_hash")
        .distinct()
    )
    hashed = lookup(
        candidates, materialize(word_matches, "shared-words"), "identity"
    ).select(
        "code_hash",
        F.explode(name_typo_hashes(words, MIN_WORD_LENGTH)).alias("name_hash"),
        F.struct(
            "identity", "code_key", "name_key", "stem", words.alias("words")
        ).alias("a"),
    )
    hashed = materialize(hashed, "spellings")
    a = F.col("a")
    b = F.col("b")
    candidate_pairs = hashed.join(
        hashed.withColumnRenamed("a", "b"), ["code_hash", "name_hash"]
    )
    ordered_pairs = candidate_pairs.where(
        (a["identity"] > b["identity"]) & (a["code_key"] != b["code_key"])
    )
    unmatched_words = [
        F.concat_ws(" ", F.array_except(left["words"], right["words"]))
        for left, right in ((a, b), (b, a))
    ]
    return (
        ordered_pairs.select(a, b)
        .distinct()
        .where(
            is_within_one_edit(a["stem"], b["stem"])
            & is_within_one_edit(*unmatched_words)
        )
    )


def _score_and_filter_pairs(
    pairs: DataFrame, identities: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Keep pairs scoring at least ``MIN_MATCH_SCORE``. Frequency counts exclude the pair's own codes and names."""
    name_counts = (
        repartition_unless_skewed(identities, "name_key")
        .groupBy("name_key")
        .agg(F.count_distinct("stem").alias("holders"))
    )
    pair_members = pairs.select(
        F.col("a.identity").alias("record_no"),
        F.col("b.identity").alias("anchor_no"),
        (F.col("a.stem") != F.col("b.stem")).cast("int").alias("code_slips"),
        (F.col("a.name_key") == F.col("b.name_key")).cast("int").alias("same_name"),
        F.inline(F.array("a", "b")),
    )
    same_name_count = F.greatest(
        F.col("holders") - 1 - F.col("same_name"), F.lit(_UNSEEN)
    )
    neighbour_count = F.greatest(F.col("neighbours") - 1, F.lit(_UNSEEN))
    expected_false_matches = (
        F.col("code_slips")
        * neighbour_count
        * same_name_count
        / max(identities.count(), _MIN_POPULATION)
    )
    return (
        pair_members.join(name_counts, "name_key")
        .join(neighbours.select("identity", "neighbours"), "identity")
        .groupBy("record_no", "anchor_no")
        .agg(
            (TYPO_RATE / (TYPO_RATE + F.avg(expected_false_matches))).alias(
                "match_score"
            )
        )
        .where(F.col("match_score") >= MIN_MATCH_SCORE)
    )
