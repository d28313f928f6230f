WITH known_assessments AS (SELECT *, NULL::INTEGER AS batch_no FROM assessments),
known_learners AS (SELECT *, NULL::INTEGER AS batch_no FROM learners),
${result_loads}
FROM added_results
