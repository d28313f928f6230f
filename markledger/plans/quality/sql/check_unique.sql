WITH keyed(table_name, batch_no, key_1, key_2, others) AS (
    SELECT 'staged_modules', batch_no, module_code, '', [module_name, topic_area] FROM staged_modules
    UNION ALL SELECT 'staged_learners', batch_no, learner_code, '', [learner_name] FROM staged_learners
    UNION ALL SELECT 'staged_results', batch_no, assessment_name, learner_code, [score] FROM staged_results
)
SELECT table_name, batch_no, key_1, key_2, count(*) AS row_count, count(DISTINCT others) > 1 AS conflicting
FROM keyed
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
