WITH ${module_figures},
judged AS (
    SELECT module_id, learner_id, max(assessment_date) OVER (PARTITION BY learner_id) >= DATE '2024-01-01' AS kept
    FROM assessment_results JOIN assessments USING (assessment_id)
)
SELECT module_code, count(*) FILTER (kept) AS kept_results, count(*) FILTER (NOT kept) AS purged_results,
       count(DISTINCT learner_id) FILTER (kept) AS kept_learners, average_score, pass_rate_percent
FROM judged JOIN learning_modules USING (module_id) JOIN module_figures USING (module_code)
GROUP BY ALL
