WITH dated AS (FROM assessment_results JOIN assessments USING (assessment_id)),
failures AS (SELECT module_id, learner_id, min(assessment_date) AS failed_on FROM dated WHERE NOT passed GROUP BY ALL),
outcomes AS (
    SELECT module_id, max(assessment_date) > failed_on AS retried,
           min(assessment_date) FILTER (passed AND assessment_date > failed_on) - failed_on AS days
    FROM failures JOIN dated USING (module_id, learner_id)
    GROUP BY module_id, learner_id, failed_on
)
SELECT module_code, count(*) AS failed_learners, count(*) FILTER (retried) AS retried_learners,
       count(days) AS recovered_learners,
       (1000 * sum(days)::BIGINT // nullif(count(days), 0) * 0.001)::DECIMAL(9, 2) AS average_days
FROM outcomes JOIN learning_modules USING (module_id)
GROUP BY module_code
