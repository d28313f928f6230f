WITH known_modules AS (SELECT *, NULL::INTEGER AS batch_no FROM learning_modules),
${assessment_loads}
FROM added_assessments
