"""Entity resolution for duplicate learner records.

Different people can share a name, so a name match alone is not enough. Records are linked by these rules:

* ``same_code``: the codes match ignoring case, spaces and punctuation, and the names share a word, allowing
  for one typo. This still matches a learner whose surname has changed.
* ``similar_code``: the names are within one edit ignoring word order, case and accents, and the codes differ by
  one edit or by a suffix such as ``-VISITOR``. The name must be rare enough to make a chance match unlikely.
  Learners who took the same assessment are treated as different people.
* ``only_candidate``: one record is missing its name or code, and the other field matches exactly one person.

Each record generates blocking keys, and only records that share a key are compared.
Each connected component of the resulting links represents one person.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.text import (
    normalize_code,
    name_words,
    typo_hashes,
    is_within_one_edit,
)
from markledger.model import LEARNERS
from markledger.operators.components import connected_components
from markledger.operators.groups import with_group_totals
from markledger.operators.joins import HotKeys, lookup
from markledger.operators.numbering import assign_sequential_ids
from markledger.operators.sizing import materialize_unless_small
from markledger.plans.models.similar_codes import MIN_WORD_LENGTH, similar_code_links
from markledger.session import run_concurrently
from markledger.sources.data_folder import DataFolder
from markledger.sources.database import table_size
from markledger.sources.scratch import materialize

# An exact code match is treated as certain; a single-candidate match has about even odds.
SAME_CODE_SCORE = 1.0
SINGLE_CANDIDATE_SCORE = 0.5


def match_duplicate_learners(
    learners: DataFrame, staged_learners: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row for each learner record that has a probable duplicate.

    A record is a stored learner or a distinct staged (code, name) pair that is not yet stored. ``person_no``
    identifies the duplicate cluster, ``main_learner_id`` is its lowest stored ID, ``matched_by`` lists the
    rules that linked the record, and ``match_score`` (0.5 to 1) is the confidence of its best link.
    """
    records = _build_match_records(learners, staged_learners)
    links_by_rule = run_concurrently(
        learners.sparkSession,
        partial(_link_by_same_code, records),
        partial(_link_by_similar_code, records, results),
        partial(
            _link_by_single_candidate, records, known="code_key", missing="name_key"
        ),
        partial(
            _link_by_single_candidate, records, known="name_key", missing="code_key"
        ),
    )
    links = materialize(reduce(DataFrame.union, links_by_rule).distinct(), "links")

    components = connected_components(links, "record_no", "anchor_no").toDF(
        "record_no", "person_no"
    )
    matched_records = materialize(
        links.select(
            F.explode(F.array("record_no", "anchor_no")).alias("record_no"),
            "rule",
            "match_score",
        )
        .groupBy("record_no")
        .agg(
            F.concat_ws(", ", F.sort_array(F.collect_set("rule"))).alias("matched_by"),
            F.max("match_score").alias("match_score"),
        )
        .join(components, "record_no", "left")
        .withColumn("person_no", F.coalesce("person_no", "record_no"))
        .join(records.drop("code_key", "name_key"), "record_no"),
        "members",
    )
    person_aggs = {"main_learner_id": F.min("learner_id"), "record_count": F.count("*")}
    result_counts = results.groupBy(F.col("learner_id").alias("record_no")).count()
    return (
        with_group_totals(matched_records, ["person_no"], person_aggs)
        .join(result_counts, "record_no", "left")
        .select(
            "person_no",
            *person_aggs,
            F.when(F.col("learner_id").isNull(), "staged")
            .otherwise("stored")
            .alias("source"),
            *LEARNERS.schema.names,
            F.coalesce("count", F.lit(0)).alias("result_count"),
            "matched_by",
            "match_score",
        )
        .orderBy("person_no", "record_no")
    )


def _build_match_records(learners: DataFrame, staged_learners: DataFrame) -> DataFrame:
    """Union stored and staged records and add match keys (null if blank). Stored IDs are reused as ``record_no``."""
    columns = LEARNERS.field_names
    new_learners = (
        staged_learners.select(*columns).distinct().join(learners, columns, "left_anti")
    )
    staged = assign_sequential_ids(
        new_learners, "record_no", columns, after=table_size(learners, LEARNERS)[1]
    )
    stored = learners.withColumn("record_no", F.col("learner_id"))
    match_keys = {
        "code_key": F.nullif(normalize_code(F.col("learner_code")), F.lit("")),
        "name_key": F.nullif(
            F.concat_ws(" ", name_words(F.col("learner_name"))), F.lit("")
        ),
    }
    return materialize(
        stored.unionByName(staged, allowMissingColumns=True).withColumns(match_keys),
        "records",
    )


def _build_links(pairs: DataFrame, rule: str, score: Column | float) -> DataFrame:
    return pairs.select(
        "record_no",
        "anchor_no",
        F.lit(rule).alias("rule"),
        F.lit(score).alias("match_score"),
    )


def _link_by_same_code(records: DataFrame) -> DataFrame:
    """Link complete records to the first record with the same code and a name word within one edit."""
    hot_keys = HotKeys(records, "code_key")
    complete_records = records.dropna(subset=["code_key", "name_key"])
    # Records with a unique code cannot match, so drop them before exploding the names.
    candidates = with_group_totals(
        complete_records, ["code_key"], {"sharers": F.count("*")}, hot_keys
    ).where(F.col("sharers") > 1)
    words = candidates.select(
        "code_key", "record_no", F.explode(F.split("name_key", " ")).alias("word")
    )
    words = materialize(
        with_group_totals(
            words, ["code_key", "word"], {"anchor_no": F.min("record_no")}, hot_keys
        ),
        "words",
    )

    typo_hash = F.explode(typo_hashes(F.col("word"), MIN_WORD_LENGTH)).alias("spelling")
    word_hashes = words.where(F.col("record_no") == F.col("anchor_no")).select(
        "code_key", typo_hash, "word", "record_no"
    )
    word_pairs = word_hashes.join(
        word_hashes.toDF("code_key", "spelling", "other", "anchor_no"),
        ["code_key", "spelling"],
    )
    fuzzy_matches = word_pairs.where(is_within_one_edit(F.col("word"), F.col("other")))
    pairs = words.unionByName(fuzzy_matches, allowMissingColumns=True).where(
        F.col("record_no") > F.col("anchor_no")
    )
    return _build_links(pairs, "same_code", SAME_CODE_SCORE)


def _link_by_similar_code(records: DataFrame, results: DataFrame) -> DataFrame:
    return _build_links(
        similar_code_links(records, results), "similar_code", F.col("match_score")
    )


def _link_by_single_candidate(
    records: DataFrame, known: str, missing: str
) -> DataFrame:
    """Link incomplete records to complete ones on the ``known`` key, if all candidates agree on the ``missing`` key."""
    incomplete_records = records.where(
        F.col(missing).isNull() & F.col(known).isNotNull()
    )
    lookup_keys = materialize_unless_small(
        incomplete_records.select(known).distinct(), "incomplete"
    )
    unambiguous_anchors = (
        lookup(records.dropna(subset=[known, missing]), lookup_keys, known, "left_semi")
        .groupBy(known)
        .agg(
            F.min("record_no").alias("anchor_no"),
            (F.min(missing) == F.max(missing)).alias("agreed"),
        )
        .where("agreed")
    )
    return _build_links(
        lookup(incomplete_records, unambiguous_anchors, known),
        "only_candidate",
        SINGLE_CANDIDATE_SCORE,
    )


def run_match_duplicate_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicates across stored and staged learner records."""
    data = DataFolder(spark, data_dir)
    return match_duplicate_learners(data.learners, data.staged_learners, data.results)
