WITH recent AS (
    SELECT *, count(*) OVER (PARTITION BY learner_id) AS results_seen
    FROM assessment_results JOIN assessments USING (assessment_id)
    QUALIFY row_number() OVER (PARTITION BY learner_id ORDER BY assessment_date DESC, assessment_id DESC) <= 3
)
SELECT learner_id, count(*)::INTEGER AS recent_results, count(*) FILTER (NOT passed)::INTEGER AS recent_failures,
       max(assessment_date) AS last_date, results_seen
FROM recent
GROUP BY learner_id, results_seen
HAVING recent_failures >= 2
