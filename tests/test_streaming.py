"""Test streaming jobs over several input deliveries, restarting the job for each. Some runs fail after writing
a micro-batch but before Spark commits it to the checkpoint, so the next run replays that micro-batch.
"""

import re
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from markledger import model
from markledger.definitions import read_sql
from markledger.sources.database import Database
from markledger.sources.inline import inline_table
from markledger.streaming.awaiting_learners import ResultsAwaitingLearners
from markledger.streaming.base import LandingZone
from markledger.streaming.intake import (
    DailyIngestionMonitor,
    StreamingResultLoader,
    run_stream_load_results,
)
from markledger.streaming.keyed_table import KeyedTable
from markledger.streaming.learners_at_risk import LearnersAtRisk
from markledger.streaming.module_monitors import ModuleStatus, RollingPassRate
from tests.awkward_data import generate_edge_case_tables
from tests.builders import SchoolFixture, table, write_data_folder
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.crashes import CRASH_POINTS, killed_while_writing


@pytest.fixture
def inbox_for(spark, tmp_path):
    def create_landing_zone(spec) -> LandingZone:
        (tmp_path / spec.name).mkdir()
        return LandingZone(spark, tmp_path / spec.name, spec.schema)

    return create_landing_zone


def run_to_completion(create_job, with_failure: bool = False):
    if with_failure:
        failing_job = create_job()
        original_store = failing_job._store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise OSError("lost before the progress was saved")

        failing_job._store = store_then_fail
        with pytest.raises(
            StreamingQueryException, match="lost before the progress was saved"
        ):
            failing_job.drain()
    job = create_job()
    job.drain()
    return job


@pytest.mark.parametrize("monitor", [ModuleStatus, RollingPassRate])
def test_monitor_started_on_empty_source_aggregates_before_shuffle(
    spark, tmp_path, inbox_for, as_if_large, written_plans, monitor
):
    school = SchoolFixture(spark, [(1, learner, 60) for learner in range(50)])
    source = inbox_for(model.RESULTS)
    query = monitor(tmp_path / "job", source, school).start(every="100 milliseconds")
    try:
        source.deliver(school.results.coalesce(1))
        query.processAllAvailable()
    finally:
        query.stop()
    (plan,) = [plan for plan in written_plans if "Scan ExistingRDD" in plan]
    assert (
        re.findall(r"Exchange|Join|partial_sum", plan.partition("Scan ExistingRDD")[0])[
            -1
        ]
        == "partial_sum"
    )
    restarted_job = run_to_completion(
        partial(monitor, tmp_path / "job", source, school)
    )
    assert {row.result_count for row in restarted_job.current().collect()} == {50}


def test_running_monitor_assigns_late_results_to_event_time_windows(
    spark, tmp_path, inbox_for
):
    sunday, monday = "2024-03-31", "2024-04-01"
    school = SchoolFixture(
        spark, [(1, 1, 90), (2, 1, 10)], {1: (1, monday), 2: (1, sunday)}
    )
    source = inbox_for(model.RESULTS)
    monitor = RollingPassRate(tmp_path / "job", source, school)
    query = monitor.start(every="100 milliseconds")
    try:
        for result_id in (1, 2):
            source.deliver(school.results.where(f"result_id = {result_id}"))
            query.processAllAvailable()
    finally:
        query.stop()

    assert sorted(
        collect_rows(
            monitor.current().select(
                "window_start", "result_count", "pass_rate_percent"
            )
        )
    ) == [
        (date(2024, 3, 4), 1, 0),
        *((date(2024, 3, day), 2, 50) for day in (11, 18, 25)),
        (date(2024, 4, 1), 1, 100),
    ]


def test_alerts_are_raised_and_withdrawn_in_event_time_order(
    spark, tmp_path, inbox_for
):
    scores = {1: 0, 2: 0, 3: 0, 4: 90, 5: 90}
    assessments = {day: (1, f"2024-01-0{day}") for day in scores}
    school = SchoolFixture(
        spark, [(day, 7, score) for day, score in scores.items()], assessments
    )
    source = inbox_for(model.RESULTS)
    create_job = partial(LearnersAtRisk, tmp_path / "job", source, school)

    def ingest(assessment_ids: str, with_failure: bool = False):
        source.deliver(school.results.where(f"assessment_id IN ({assessment_ids})"))
        return run_to_completion(create_job, with_failure)

    assert collect_rows(ingest("2, 3").current()) == [(7, 2, 2, date(2024, 1, 3), 2)]
    assert collect_rows(ingest("4, 5", with_failure=True).current()) == []
    assert collect_rows(ingest("1").alerts()) == [
        (7, 3, 1, date(2024, 1, 5), 5, "withdrawn")
    ]


def test_daily_ingestion_deduplicates_across_micro_batches(spark, tmp_path, inbox_for):
    end_of_day = datetime(2025, 1, 1, 23, 59, 59, 999999)
    batch_1 = [("A", "L1", "50", 2, end_of_day)] * 2 + [(None, None, None, 2, None)]
    batch_2 = [
        *batch_1,
        ("A", None, "7e1", 1, end_of_day),
        ("A", "L1", "50", 5, end_of_day),
    ]
    source = inbox_for(model.STAGED_RESULTS)
    for rows in (batch_1, batch_2):
        source.deliver(table(spark, model.STAGED_RESULTS, rows))
        job = run_to_completion(
            partial(DailyIngestionMonitor, tmp_path / "job", source),
            with_failure=rows is batch_2,
        )
    assert_same_rows(
        job.current().collect(),
        [(date(2025, 1, 1), 3, 1, 1, 1, 5), (None, 1, 1, 1, 2, 2)],
    )


def test_outcomes_are_updated_as_enrolments_arrive(spark, tmp_path, inbox_for):
    entered_at = datetime(2025, 3, 20)
    deadline = entered_at + timedelta(hours=720)
    results = inbox_for(model.STAGED_RESULTS)
    enrolments = inbox_for(model.STAGED_LEARNERS)
    create_job = partial(
        ResultsAwaitingLearners,
        tmp_path / "job",
        results,
        enrolments,
        SchoolFixture(spark, [(1, 1, 60)]),
    )

    def ingest(enrolment_times: dict, codes=(), with_failure: bool = False):
        results.deliver(
            table(
                spark,
                model.STAGED_RESULTS,
                [("A", code, "50", 1, entered_at) for code in codes],
            )
        )
        duplicated_rows = [
            (code, "Ann", 1, enrolled_at)
            for code, enrolled_at in enrolment_times.items()
        ] * 2
        enrolments.deliver(table(spark, model.STAGED_LEARNERS, duplicated_rows))
        outcomes_df = run_to_completion(create_job, with_failure).current()
        return sorted(
            collect_rows(outcomes_df.select("learner_code", "enrolled_at", "outcome"))
        )

    expired = [("a", None, "expired")] * 2 + [("b", None, "expired")]
    past_deadline = deadline + timedelta(microseconds=1)
    assert (
        ingest(
            {"a": None, "b": past_deadline, "c": entered_at},
            ["a", "a", "b", "L1", None],
        )
        == expired
    )
    assert (
        ingest({"a": deadline}, with_failure=True)
        == [("a", deadline, "released")] * 2 + expired[2:]
    )
    assert ingest({"a": entered_at, "b": deadline, "c": deadline}, ["c"]) == [
        *[("a", entered_at, "ready")] * 2,
        ("b", deadline, "released"),
        ("c", entered_at, "ready"),
    ]


class TestResultLoad:
    @pytest.mark.parametrize("buckets", [None, 3])
    def test_results_are_inserted_exactly_once(
        self, spark, tmp_path, inbox_for, buckets
    ):
        database = Database(
            spark, f"streamed_into_{buckets}_buckets", tmp_path / "database", buckets
        )
        database.copy_from(SchoolFixture(spark, [(1, 1, 60), (2, 2, 40)]))
        source = inbox_for(model.STAGED_RESULTS)
        create_job = partial(StreamingResultLoader, tmp_path / "job", source, database)
        first_batch_df = table(
            spark, model.STAGED_RESULTS, [("A1", "L2", "70", 1), ("A1", "L2", "71", 1)]
        )

        source.deliver(first_batch_df)
        for crash_point in CRASH_POINTS[:2]:
            with killed_while_writing(model.RESULTS, crash_point):
                create_job().drain()
            assert database.results.count() == 2
        run_to_completion(create_job, with_failure=True)

        source.deliver(first_batch_df)
        source.deliver(
            table(
                spark,
                model.STAGED_RESULTS,
                [("A1", "L2", "5", 2), ("A2", "L1", "5", 2)],
            )
        )
        job = run_to_completion(create_job)

        assert sorted(collect_rows(job.current())) == [
            (3, 1, 2, 70, True, 1),
            (4, 2, 1, 5, False, 2),
        ]
        assert database.results.count() == 4
        assert collect_rows(job.loader.quarantined()) == [
            ("A1", "L2", "71", 1, None, "repeated_pair")
        ]

    def test_streaming_load_matches_batch_load(self, spark, tmp_path):
        tables = generate_edge_case_tables()
        folder = write_data_folder(tmp_path, tables, files=2)
        inserted_df = run_stream_load_results(spark, folder)

        batch_sql = f"SELECT * EXCLUDE (result_id) FROM ({read_sql('load_results_with_quarantine')})"
        count = assert_matches_sql(inserted_df.drop("result_id"), batch_sql, folder)
        ids = {row.result_id for row in inserted_df.collect()}
        assert len(ids) == count > 0
        assert min(ids) > max(row[0] for row in tables["assessment_results"])


def test_keyed_table_upserts_match_dict_with_bounded_version_count(spark, tmp_path):
    schema, expected = "name string, value int", {}
    for batch_id, names in enumerate(["ab", "bc", "", "d", "ad", "e", *"afbgchdiejkl"]):
        keyed_table = KeyedTable(spark, tmp_path, schema, "name", ["name"], fan_in=2)
        previous_state = dict(expected)
        expected.update(dict.fromkeys(names, batch_id))
        keyed_table.upsert(
            batch_id, inline_table(spark, [(name, batch_id) for name in names], schema)
        )
        assert sorted(collect_rows(keyed_table.rows())) == sorted(expected.items())
        assert dict(collect_rows(keyed_table.rows(before=batch_id))) == previous_state
        assert keyed_table.changes(batch_id).count() == len(names)
        assert len(list(tmp_path.iterdir())) <= batch_id.bit_count() + 1

    matched_df = keyed_table.rows(
        matching=inline_table(spark, [("a",), ("z",), (None,)], "name string")
    )
    assert collect_rows(matched_df) == [("a", 6)]
    assert re.search(r"PushedFilters: \[.*In\(name", get_physical_plan(matched_df))
