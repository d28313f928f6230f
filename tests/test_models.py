import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from markledger import model
from markledger.operators.two_way_effects import (
    LEAST_SQUARES,
    ConvergenceError,
    fit_two_way_effects,
)
from markledger.plans.models import abilities, forecasts
from markledger.plans.models.duplicates import match_duplicate_learners
from markledger.plans.models.marking import rank_marking_anomalies
from markledger.plans.models.recommendations import recommend_next_modules
from markledger.plans.models.segments import learner_segments
from markledger.sources.data_folder import DataFolder
from markledger.sources.editions import VersionStore
from tests.builders import SchoolFixture, table
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def data(spark, data_root):
    return DataFolder(spark, data_root / "sf0.01")


class TestAbilities:
    @pytest.fixture
    def sittings(self):
        """Return random results, plus an assessment that nearly everyone passes and an isolated learner who fails."""
        rng = random.Random(2)
        pairs = sorted({(rng.randrange(1, 12), rng.randrange(40)) for _ in range(150)})
        rows = [(*pair, rng.randrange(101)) for pair in pairs]
        return [*rows, *((0, learner, 95) for learner in range(400)), (99, 999, 0)]

    @staticmethod
    def design(sittings):
        entities = sorted(
            {("assessment", row[0]) for row in sittings}
            | {("learner", row[1]) for row in sittings}
        )
        matrix = [
            [
                entity in (("assessment", row[0]), ("learner", row[1]))
                for entity in entities
            ]
            for row in sittings
        ]
        return (
            entities,
            np.array(matrix, dtype=float),
            np.array([row[2] for row in sittings], dtype=float),
        )

    def test_adjusted_scores_match_closed_form_solution(
        self, spark, sittings, as_if_large
    ):
        entities, x, percent = self.design(sittings)
        effects = np.linalg.solve(
            x.T @ x + 5 * np.eye(len(entities)), x.T @ (percent - percent.mean())
        )
        expected = zip(
            entities, x.sum(0), x.T @ percent / x.sum(0), percent.mean() + effects
        )

        school = SchoolFixture(
            spark,
            [*sittings, (1, 500, 100.01), (50, 1, 0)],
            {50: (1, "2024-01-15", 0, 0)},
        )
        assert_same_rows(
            abilities.difficulty_adjusted_scores(
                school.results, school.assessments
            ).collect(),
            [
                (*entity, int(count), raw, adjusted)
                for entity, count, raw, adjusted in expected
            ],
            tolerance=1e-7,
        )

    def test_rasch_fit_maximises_penalised_likelihood(self, spark, sittings):
        entities, x, percent = self.design(sittings)
        fitted = sorted(
            collect_rows(
                abilities.calibrate_pass_odds(SchoolFixture(spark, sittings).results)
            )
        )
        passed = percent >= 50
        assert [row[:4] for row in fitted] == [
            (*key, n, k) for key, n, k in zip(entities, x.sum(0), x.T @ passed)
        ]

        x *= [1 if entity == "learner" else -1 for entity, _ in entities]
        effects = np.log([row[4] for row in fitted])
        probability = 1 / (1 + np.exp(-x @ effects))
        hessian = x.T @ (x * (probability * (1 - probability))[:, None]) + np.eye(
            len(effects)
        )
        newton_step = np.linalg.solve(hessian, x.T @ (passed - probability) - effects)
        assert np.abs(newton_step).max() < 1e-6

    def test_raises_convergence_error_at_max_sweeps(self, spark, sittings):
        df = SchoolFixture(spark, sittings).results.selectExpr(
            "learner_id", "assessment_id", "double(score) AS outcome"
        )
        initial_effects = [
            df.select(key, F.lit(0.0).alias("effect")).distinct()
            for key in df.columns[:2]
        ]
        with pytest.raises(ConvergenceError, match="after 1 sweeps"):
            fit_two_way_effects(
                df,
                *initial_effects,
                LEAST_SQUARES,
                penalty=5,
                tolerance=1e-6,
                max_sweeps=1,
            )


class TestForecasts:
    def test_pass_predictions_beat_pass_rate_baseline(self, data):
        forecast = forecasts.predict_pass(data.results, data.assessments)
        pdf = forecast.predictions.toPandas()
        holdout_df = data.results.join(data.assessments, "assessment_id").where(
            F.col("assessment_date") >= forecasts.TRAIN_TEST_CUTOFF
        )
        assert len(pdf) == pdf.result_id.nunique() == holdout_df.count()
        assert pdf.pass_probability.between(0, 1).all()

        passed_count = pdf.passed.sum()
        auc = (
            pdf.pass_probability.rank()[pdf.passed].mean() - (passed_count + 1) / 2
        ) / (len(pdf) - passed_count)
        assert auc > 0.75
        assert forecast.quality["roc_auc"] == pytest.approx(auc, abs=1e-3)
        assert forecast.quality["mse"] == pytest.approx(
            ((pdf.pass_probability - pdf.passed) ** 2).mean()
        )
        assert forecast.quality["mse"] < forecast.quality["baseline_mse"]

    def test_score_predictions_beat_mean_baseline(self, data, tmp_path):
        forecast = forecasts.predict_score(data.results, data.assessments)
        pdf = forecast.predictions.toPandas()
        rmse = np.sqrt(((pdf.predicted_percent - pdf.actual_percent) ** 2).mean())
        assert pdf.predicted_percent.between(0, 100).all()
        assert rmse == pytest.approx(forecast.quality["rmse"])
        assert (
            rmse
            < 0.88 * pdf.actual_percent.std()
            <= 0.88 * forecast.quality["baseline_rmse"] * 1.001
        )

        forecast.reported("scores", str(tmp_path))
        expected_row = (
            "scores",
            "rmse",
            forecast.quality["rmse"],
            forecast.quality["baseline_rmse"],
        )
        assert (
            expected_row
            in collect_rows(VersionStore(data.spark, tmp_path).newest())
            == collect_rows(data.spark.table("scores_quality"))
        )

    def test_no_leakage_from_same_day_or_future_results(self, data):
        cutoff = date(2024, 10, 21)
        dated_df = data.results.join(
            data.assessments.select("assessment_id", "assessment_date"), "assessment_id"
        )
        is_perturbed = F.col("assessment_date") >= cutoff
        score = F.when(is_perturbed, F.lit(1).cast("decimal(5,2)")).otherwise(
            F.col("score")
        )
        perturbed_df = dated_df.withColumns(
            {"passed": F.col("passed") != is_perturbed, "score": score}
        )

        def predict_through_cutoff(results_df):
            predictions_df = forecasts.predict_pass(
                results_df.drop("assessment_date"), data.assessments
            ).predictions
            filtered_df = predictions_df.join(
                dated_df.where(F.col("assessment_date") <= cutoff),
                "result_id",
                "left_semi",
            )
            return collect_rows(filtered_df.select("result_id", "pass_probability"))

        assert dated_df.where(F.col("assessment_date") == cutoff).count() > 1000
        assert_same_rows(
            predict_through_cutoff(perturbed_df), predict_through_cutoff(dated_df)
        )

    @pytest.mark.parametrize(
        ("training", "probability", "percent"),
        [
            ([], 0.5, 50),
            ([(1, 1, 80), (1, 2, 80)], 1, 80),
            ([(1, 1, 80), (1, 2, 80), (1, 3, 80), (1, 4, 0)], 0.75, 60),
        ],
        ids=["no training results", "one outcome", "no history to learn from"],
    )
    def test_falls_back_to_mean_with_insufficient_training_data(
        self, spark, training, probability, percent
    ):
        school = SchoolFixture(spark, [*training, (2, 9, 30)], {2: (5, "2024-07-01")})
        pass_predictions_df = forecasts.predict_pass(
            school.results, school.assessments
        ).predictions
        score_predictions_df = forecasts.predict_score(
            school.results, school.assessments
        ).predictions
        assert [row.pass_probability for row in pass_predictions_df.collect()] == [
            pytest.approx(probability)
        ]
        assert [row.predicted_percent for row in score_predictions_df.collect()] == [
            pytest.approx(percent)
        ]


class TestSegments:
    def test_segments_are_compact_and_ordered_by_mean_score(self, data):
        pdf = learner_segments(data.results, data.assessments).toPandas()
        features = np.column_stack(
            [pdf.mean_percent, pdf.pass_share, np.log(pdf.result_count)]
        )
        features = (features - features.mean(0)) / features.std(0)
        centroids = np.array(
            [features[pdf.segment == segment].mean(0) for segment in (1, 2, 3, 4)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(2)

        assert (distances.argmin(1) + 1 == pdf.segment).mean() > 0.98
        assert (
            distances[np.arange(len(pdf)), pdf.segment - 1].sum()
            < 0.45 * (features**2).sum()
        )
        assert list(centroids[:, 0]) == sorted(centroids[:, 0])

    def test_raises_convergence_error_at_max_iterations(self, data):
        with pytest.raises(ConvergenceError, match="after 1 iterations"):
            learner_segments(data.results, data.assessments, max_iterations=1)

    @pytest.mark.parametrize(
        ("scores", "segments"),
        [([70, 70, 70], [1, 1, 1]), ([90, 10, 90, 10], [2, 1, 2, 1])],
    )
    def test_learners_with_identical_features_share_a_segment(
        self, spark, scores, segments
    ):
        school = SchoolFixture(
            spark, [(1, learner, score) for learner, score in enumerate(scores)]
        )
        segments_df = learner_segments(school.results, school.assessments).orderBy(
            "learner_id"
        )
        assert [row.segment for row in segments_df.collect()] == segments


class TestRecommendations:
    def test_recommendations_beat_popularity_baseline_on_holdout(self, data):
        forecast = recommend_next_modules(data.results, data.assessments, data.modules)
        modules_by_split = {False: defaultdict(set), True: defaultdict(set)}
        results_df = data.results.join(data.assessments, "assessment_id").join(
            data.modules, "module_id"
        )
        for learner, code, day in collect_rows(
            results_df.select("learner_id", "module_code", "assessment_date")
        ):
            modules_by_split[day >= forecasts.TRAIN_TEST_CUTOFF][learner].add(code)
        history = modules_by_split[False]
        holdout = modules_by_split[True]
        recommended = defaultdict(dict)
        for learner, rank, code in collect_rows(forecast.predictions):
            recommended[learner][code] = rank

        catalogue = set().union(*history.values())
        assert recommended.keys() == history.keys()
        assert all(
            sorted(codes.values()) == [1, 2, 3] for codes in recommended.values()
        )
        assert all(
            codes.keys() <= catalogue - history[learner]
            for learner, codes in recommended.items()
        )
        hits = [
            bool(relevant & recommended[key].keys())
            for key in history
            if (relevant := holdout[key] & catalogue - history[key])
        ]
        assert forecast.quality["hit_rate"] == pytest.approx(np.mean(hits))
        assert forecast.quality["hit_rate"] > 2 * forecast.quality["baseline_hit_rate"]

    def test_recommendations_are_robust_to_popularity_bias(self, data):
        largest_id = (
            data.results.groupBy("assessment_id")
            .count()
            .orderBy(F.desc("count"))
            .first()
            .assessment_id
        )
        shifted_date = F.when(
            F.col("assessment_id") == largest_id, date(2024, 6, 30)
        ).otherwise(F.col("assessment_date"))
        assessments_df = data.assessments.withColumn("assessment_date", shifted_date)
        metrics = recommend_next_modules(
            data.results, assessments_df, data.modules
        ).quality
        assert metrics["hit_rate"] > 2 * metrics["baseline_hit_rate"]

    def test_ignores_holdout_results_and_returns_all_candidates_when_under_limit(
        self, spark
    ):
        assessments = {1: (1, "2024-01-01"), 2: (2, "2024-02-01"), 3: (3, "2024-03-01")}
        assessments |= {4: (4, "2024-07-01"), 5: (2, "2024-08-01")}
        histories = {1: [1, 3], 2: [1, 4, 5], 3: [2], 4: [2], 5: [2, 3], 6: [4]}
        school = SchoolFixture(
            spark,
            [
                (assessment, learner, 60)
                for learner in histories
                for assessment in histories[learner]
            ],
            assessments,
        )
        forecast = recommend_next_modules(
            school.results, school.assessments, school.modules
        )
        recommended = defaultdict(list)
        for learner, _, code in sorted(collect_rows(forecast.predictions)):
            recommended[learner].append(code)
        assert recommended == {
            1: ["M2"],
            2: ["M3", "M2"],
            3: ["M3", "M1"],
            4: ["M3", "M1"],
            5: ["M1"],
        }


def test_links_duplicates_but_not_distinct_learners_with_same_name(spark, as_if_large):
    # All names and codes are synthetic.
    stored = [
        (1, "T-100200A", "Zoë Ørnfeld"),
        (2, " t-100200a", "Zoe Ornfel"),
        (3, "T-555111B", "Ann Oakley"),
        (4, "T-987654C", "Ann Oakley"),
        (5, "T-300301D", "Tim Twinning"),
        (6, "T-300302D", "Tim Twinning"),
        (7, "T-777888E", "Mira Stone"),
        (8, "T-246810F", "Rare Person"),
    ]
    staged = [
        ("T-100200A", "Zoë Ørnfeld"),
        ("T-102000A", "ORNFELD, Zoe"),
        ("T-555111B-VISITOR", "Oakley, Ann"),
        (None, "Ann Oakley"),
        ("T-777888E", "Mira Rivers"),
        ("T-777888E", " "),
        ("t-777888e", "Someone Else"),
        ("", "Rare Person"),
        ("T-246810F", None),
        (None, None),
    ]
    matched_df = match_duplicate_learners(
        table(spark, model.LEARNERS, stored),
        table(spark, model.STAGED_LEARNERS, [(*row, 1) for row in staged * 2]),
        SchoolFixture(spark, [(1, 5, 60), (1, 6, 70), (1, 1, 50), (1, 2, 50)]).results,
    )
    clusters = defaultdict(set)
    for row in matched_df.collect():
        clusters[row.main_learner_id].add(
            row.learner_id or (row.learner_code, row.learner_name, row.matched_by)
        )
    assert clusters == {
        1: {1, 2, ("T-102000A", "ORNFELD, Zoe", "similar_code")},
        3: {3, ("T-555111B-VISITOR", "Oakley, Ann", "similar_code")},
        7: {7, ("T-777888E", "Mira Rivers", "same_code")},
        8: {
            8,
            ("", "Rare Person", "only_candidate"),
            ("T-246810F", None, "only_candidate"),
        },
    }


def get_linked_ids(spark, learners):
    matched = match_duplicate_learners(
        table(spark, model.LEARNERS, learners),
        table(spark, model.STAGED_LEARNERS, []),
        table(spark, model.RESULTS, []),
    ).collect()
    assert all(0.5 <= row.match_score <= 1 for row in matched)
    return {
        (row.main_learner_id, row.learner_id)
        for row in matched
        if row.main_learner_id != row.learner_id
    }


def test_fuzzy_matching_allows_at_most_one_edit_per_field(spark):
    # All names and codes are synthetic.
    learners = [
        (1, "L-777001", "Jonathan Smithers"),
        (2, "L-777010", "Jonathon Smithers"),
    ]
    learners += [(3, "L-100234", "Ann Lee"), (4, "L-102345", "Ann Lee")]
    assert get_linked_ids(spark, learners) == {(1, 2)}


def test_finds_duplicates_among_common_names_and_sequential_codes(spark):
    rng = random.Random(3)

    def generate_word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstu", k=7))

    # Synthetic learners, half of whom share twenty names.
    common_names = [f"{generate_word()} {generate_word()}" for _ in range(20)]
    learners = [
        (
            i,
            f"L-{100_000 + i}",
            (
                rng.choice(common_names)
                if i % 2
                else f"{generate_word()} {generate_word()}"
            ),
        )
        for i in range(6000)
    ]
    expected_pairs = set()
    for learner_id, code, name in rng.sample(learners[::2], 100):
        typo_index, (first, last) = rng.randrange(2, 8), name.split()
        duplicate_name = rng.choice([name, f"{last}, {first}", f"z{first[1:]} {last}"])
        learners.append(
            (
                10_000 + learner_id,
                f"{code[:typo_index]}x{code[typo_index + 1 :]}",
                duplicate_name,
            )
        )
        expected_pairs.add((learner_id, 10_000 + learner_id))

    actual_pairs = get_linked_ids(spark, learners)
    assert len(actual_pairs & expected_pairs) >= 0.95 * max(
        len(expected_pairs), len(actual_pairs)
    )


def test_injected_marking_anomalies_rank_first(spark):
    rng = random.Random(4)

    def sample_normal_score():
        return round(min(99, max(1, rng.gauss(66, 14))), 1)

    anomaly_samplers = {
        "pile-up at the pass mark": lambda: rng.choice([50, sample_normal_score()]),
        "very low scores or a smaller scale": lambda: round(
            abs(rng.gauss(10, 10)) + 1, 1
        ),
        "scores outside the scale": lambda: round(sample_normal_score() * 2, 1),
        "scores nearly all alike": lambda: 66,
    }
    samplers = [*anomaly_samplers.values(), *[sample_normal_score] * 150]
    results = [
        (assessment, learner, sampler())
        for assessment, sampler in enumerate(samplers)
        for learner in range(40)
    ]
    # Neither a very large, slightly easier assessment nor a single low score should be flagged as an anomaly.
    results += [
        (500, learner, min(99.5, round(sample_normal_score() + 1, 1)))
        for learner in range(8000)
    ] + [(501, 1, 35)]
    school = SchoolFixture(spark, results)

    ranked = sorted(
        rank_marking_anomalies(school.results, school.assessments).collect()
    )
    assert [row.place for row in ranked] == list(range(1, len(samplers) + 3))
    assert {
        row.assessment_id: row.pattern for row in ranked if row.needs_review
    } == dict(enumerate(anomaly_samplers))
