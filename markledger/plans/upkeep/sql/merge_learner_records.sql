WITH survivors AS (
    SELECT learner_id, min(learner_id) OVER (PARTITION BY lower(trim(learner_code, ' '))) AS survivor_id FROM learners
),
moved AS (
    SELECT r.*, coalesce(survivor_id, learner_id) AS new_id FROM assessment_results r LEFT JOIN survivors USING (learner_id)
)
SELECT result_id, assessment_id, m.learner_id AS old_learner_id, new_id AS learner_id, score, passed,
       CASE WHEN result_id > min(result_id) OVER (PARTITION BY assessment_id, new_id) THEN 'set_aside'
            WHEN m.learner_id <> new_id THEN 'moved'
            ELSE 'unchanged' END AS action
FROM moved m
