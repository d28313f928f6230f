WITH dated AS (
    SELECT *, date_trunc('month', min(assessment_date) OVER (PARTITION BY learner_id))::DATE AS cohort_month
    FROM assessment_results JOIN assessments USING (assessment_id)
),
cohorts AS (SELECT cohort_month, count(DISTINCT learner_id) AS cohort_size FROM dated GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, assessment_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT learner_id) AS active_learners,
       (100000 * active_learners // cohort_size * 0.001)::DECIMAL(5, 2) AS retention_percent,
       (100000 * count(*) FILTER (passed) // count(*) * 0.001)::DECIMAL(5, 2) AS pass_rate_percent
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
