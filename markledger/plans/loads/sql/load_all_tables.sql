WITH ${all_loads},
events(table_name, batch_no, kind, accepted) AS (
    SELECT 'learning_modules', batch_no, unnest(['staged', 'matched']), true FROM staged_modules
    UNION ALL SELECT 'learners', batch_no, unnest(['staged', 'matched']), true FROM staged_learners
    UNION ALL SELECT 'assessments', batch_no, 'staged', true FROM staged_assessments
    UNION ALL SELECT 'assessments', batch_no, 'matched', true FROM matched_assessments
    UNION ALL SELECT 'assessment_results', batch_no, 'staged', true FROM staged_results
    UNION ALL SELECT 'assessment_results', batch_no, 'matched', true FROM matched_results GROUP BY batch_no, row_no
    UNION ALL SELECT 'learning_modules', batch_no, 'candidate', accepted FROM module_candidates
    UNION ALL SELECT 'learners', batch_no, 'candidate', accepted FROM learner_candidates
    UNION ALL SELECT 'assessments', batch_no, 'candidate', accepted FROM assessment_candidates
    UNION ALL SELECT 'assessment_results', batch_no, 'candidate', accepted FROM result_candidates
),
loads AS (
    SELECT batch_no,
           unnest(['learning_modules', 'learners', 'assessments', 'assessment_results']) AS table_name,
           unnest([(SELECT count(*) FROM learning_modules), (SELECT count(*) FROM learners),
                   (SELECT count(*) FROM assessments), (SELECT count(*) FROM assessment_results)]) AS rows_before
    FROM (SELECT DISTINCT batch_no FROM events)
),
counted AS (
    SELECT batch_no, table_name, rows_before,
           count(*) FILTER (kind = 'staged') AS staged_rows,
           staged_rows - count(*) FILTER (kind = 'matched') AS dropped_rows,
           count(*) FILTER (kind = 'candidate') AS candidate_rows,
           coalesce(bool_and(accepted), true) AS accepted
    FROM loads LEFT JOIN events USING (batch_no, table_name)
    GROUP BY batch_no, table_name, rows_before
)
SELECT * EXCLUDE (rows_before),
       rows_before + sum(if(accepted, candidate_rows, 0)) OVER (PARTITION BY table_name ORDER BY batch_no)::BIGINT
           AS rows_after
FROM counted
