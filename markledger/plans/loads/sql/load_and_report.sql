WITH ${all_loads},
known_results AS (FROM assessment_results UNION ALL BY NAME FROM added_results)
FROM (
    WITH learning_modules AS (FROM known_modules),
    assessments AS (FROM known_assessments),
    assessment_results AS (FROM known_results),
    ${module_figures}
    FROM module_figures
)
