from markledger import model
from markledger.plans.quality import feeds, imported, silent_losses, stored
from tests.builders import SchoolFixture, table, write_data_folder
from tests.comparison import collect_rows


def test_verification_detects_constraint_violations_from_external_writer(
    spark, tmp_path
):
    tables = {
        "learning_modules": [(1, "M", "Module", "Topic"), (2, "M", "x" * 101, "Topic")],
        "learners": [(1, "L1", None), (1, "L2", "Bo")],
        "assessments": [
            (1, 1, "Twin", "2024-01-01", 100, 50),
            (2, 9, "Twin", "2024-01-01", 100, 50),
        ],
        "assessment_results": [
            (1, 1, 7, 50, True),
            (2, 1, 7, 50, True),
            (None, None, 1, 50, True),
        ],
    }
    audit_df = stored.run_verify_stored_tables(
        spark, write_data_folder(tmp_path, tables)
    )
    assert sorted(collect_rows(audit_df.where("NOT holds").drop("holds"))) == [
        ("assessment_results", "assessment_id_filled", 1),
        ("assessment_results", "learner_id_exists", 2),
        ("assessment_results", "primary_key", 1),
        ("assessment_results", "unique_key", 2),
        ("assessments", "module_id_exists", 1),
        ("learners", "learner_name_filled", 1),
        ("learners", "primary_key", 2),
        ("learning_modules", "module_name_fits", 1),
        ("learning_modules", "unique_key", 2),
    ]


def test_duplicates_with_null_and_non_null_values_conflict(spark):
    rows = [
        ("same", None, 1),
        ("same", None, 1),
        ("differs", None, 1),
        ("differs", "", 1),
        ("differs", "", 2),
    ]
    staged_df = table(
        spark, model.STAGED_LEARNERS, [*rows, (None, "", 1), (None, "", 1)]
    )
    assert sorted(
        collect_rows(feeds.check_unique({model.STAGED_LEARNERS: staged_df}))
    ) == [
        ("staged_learners", 1, "differs", "", 2, True),
        ("staged_learners", 1, "same", "", 2, False),
    ]


def test_profile_breaks_ties_by_code_point_and_handles_all_null_columns(spark):
    staged_df = table(
        spark,
        model.STAGED_LEARNERS,
        [(code, None, 1) for code in ["😀", "😀", "～", "～", "", "  ", "\t"]],
    )
    assert sorted(
        collect_rows(
            feeds.profile_staged_columns({model.STAGED_LEARNERS: staged_df}).drop(
                "table_name"
            )
        )
    ) == [
        ("learner_code", 7, 0, 2, 5, 2, "～", 2),
        ("learner_name", 7, 7, 0, 0, None, None, 0),
    ]


def test_late_parent_check_excludes_stored_and_missing_parents(spark):
    school = SchoolFixture(spark, [(1, 1, 60)])
    pairs = [
        ("A1", "L1"),
        ("A1", "new"),
        ("New", "L1"),
        ("New", "new"),
        ("New", "nobody"),
        (None, "new"),
    ]
    late_parent_df = silent_losses.find_late_parent_results(
        table(spark, model.STAGED_RESULTS, [(*pair, "50", 1) for pair in pairs]),
        table(
            spark,
            model.STAGED_LEARNERS,
            [("L1", "Again", 5), ("new", None, 2), ("new", "Ann", 4)],
        ),
        table(spark, model.STAGED_ASSESSMENTS, [(None, "New", None, None, None, 3)]),
        school.learners,
        school.assessments,
    )
    assert sorted(collect_rows(late_parent_df.drop("score", "batch_no"))) == [
        ("A1", "new", 2, "learner"),
        ("New", "L1", 3, "assessment"),
        ("New", "new", 3, "both"),
    ]


def test_reconciliation_reports_mismatch_if_any_duplicate_differs(spark):
    school = SchoolFixture(spark, [(1, learner, 60) for learner in range(1, 5)])
    rows = [(1, 1, 60, True)] * 2 + [
        (1, 2, 60, True),
        (1, 2, None, True),
        (1, 3, 60, False),
        (1, 9),
        (1, None),
    ]
    imported_df = table(spark, model.RESULTS, [(None, *row) for row in rows])
    assert collect_rows(
        imported.reconcile_imported_results(imported_df, school.results)
    ) == [(1, 1, 1, 1, 2)]
