WITH ${staged_cells},
profiled(table_name, column_name) AS (
    SELECT 'staged_modules', unnest(['module_code', 'module_name', 'topic_area'])
    UNION ALL SELECT 'staged_learners', unnest(['learner_code', 'learner_name'])
    UNION ALL SELECT 'staged_assessments',
        unnest(['module_code', 'assessment_name', 'assessment_date', 'max_score', 'pass_score'])
    UNION ALL SELECT 'staged_results', unnest(['assessment_name', 'learner_code', 'score'])
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM cells)
SELECT table_name, column_name,
       count(batch_no) AS row_count,
       count(batch_no) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM profiled LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
