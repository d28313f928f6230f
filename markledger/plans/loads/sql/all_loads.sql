${module_loads},
known_modules AS (FROM learning_modules UNION ALL BY NAME FROM added_modules),
${learner_loads},
known_learners AS (FROM learners UNION ALL BY NAME FROM added_learners),
${assessment_loads},
known_assessments AS (FROM assessments UNION ALL BY NAME FROM added_assessments),
${result_loads}
