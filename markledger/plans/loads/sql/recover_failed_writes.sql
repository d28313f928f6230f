WITH ${all_loads},
known(table_name, id, load_key, batch_no) AS MATERIALIZED (
    SELECT 'learning_modules', module_id, module_code, batch_no FROM known_modules
    UNION ALL SELECT 'learners', learner_id, learner_code, batch_no FROM known_learners
    UNION ALL SELECT 'assessments', assessment_id, assessment_name, batch_no FROM known_assessments
    UNION ALL SELECT 'assessment_results', result_id, concat(assessment_id, '/', learner_id), batch_no
    FROM (FROM assessment_results UNION ALL BY NAME FROM added_results)
),
moments(table_name, moment, failed_batch_no) AS (
    SELECT table_name, 'after_failure', min(batch_no) FROM known WHERE batch_no IS NOT NULL GROUP BY table_name
    UNION ALL SELECT unnest(['learning_modules', 'learners', 'assessments', 'assessment_results']), 'final', NULL
)
SELECT m.*, count(id) AS row_count, count(DISTINCT id) AS distinct_ids, count(DISTINCT load_key) AS distinct_keys,
       max(id) AS highest_id
FROM moments m LEFT JOIN known k ON k.table_name = m.table_name AND (moment = 'final' OR batch_no IS NULL)
GROUP BY ALL
