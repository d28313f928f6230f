cells(table_name, batch_no, column_name, value) AS (
    SELECT 'staged_modules', batch_no, unnest(['module_code', 'module_name', 'topic_area']),
           unnest([module_code, module_name, topic_area])
    FROM staged_modules
    UNION ALL
    SELECT 'staged_learners', batch_no, unnest(['learner_code', 'learner_name']), unnest([learner_code, learner_name])
    FROM staged_learners
    UNION ALL
    SELECT 'staged_assessments', batch_no,
           unnest(['module_code', 'assessment_name', 'assessment_date', 'max_score', 'pass_score']),
           unnest([module_code, assessment_name, assessment_date, max_score, pass_score])
    FROM staged_assessments
    UNION ALL
    SELECT 'staged_results', batch_no, unnest(['assessment_name', 'learner_code', 'score']),
           unnest([assessment_name, learner_code, score])
    FROM staged_results
)
