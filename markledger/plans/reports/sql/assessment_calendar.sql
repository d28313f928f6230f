SELECT assessment_date, module_code, assessment_name, assessment_id
FROM assessments JOIN learning_modules USING (module_id)
ORDER BY ALL
