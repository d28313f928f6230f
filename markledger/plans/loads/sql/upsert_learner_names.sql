WITH winners AS (
    SELECT learner_code, learner_name AS new_name FROM staged_learners
    WHERE length(learner_code) <= 20 AND length(learner_name) <= 100
    QUALIFY row_number() OVER (
        PARTITION BY learner_code ORDER BY batch_no DESC, entered_at DESC NULLS LAST, learner_name DESC
    ) = 1
)
SELECT learner_id, learner_code, coalesce(new_name, l.learner_name) AS learner_name,
       if(new_name <> l.learner_name, l.learner_name, NULL) AS previous_name,
       if(new_name <> l.learner_name, 'updated', 'unchanged') AS action
FROM learners l LEFT JOIN winners USING (learner_code)
UNION ALL
SELECT (SELECT coalesce(max(learner_id), 0) FROM learners) + row_number() OVER (ORDER BY learner_code),
       learner_code, new_name, NULL, 'inserted'
FROM winners ANTI JOIN learners USING (learner_code)
