SELECT module_code, module_name, count(*) AS assessment_count
FROM assessments JOIN learning_modules USING (module_id)
GROUP BY ALL
