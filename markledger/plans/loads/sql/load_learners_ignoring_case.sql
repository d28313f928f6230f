WITH candidates AS (
    WITH RECURSIVE offers AS (
        SELECT *, true AS must_be_unique,
               (length(learner_code) <= 20 AND length(learner_name) <= 100) IS NOT TRUE AS faulty
        FROM (SELECT *, lower(rtrim(learner_code, ' ')) AS load_key FROM staged_learners)
        ANTI JOIN (SELECT lower(rtrim(learner_code, ' ')) AS load_key FROM learners) USING (load_key)
    ),
    ${replayed_offers}
)
SELECT (SELECT coalesce(max(learner_id), 0) FROM learners)
           + row_number() OVER (ORDER BY batch_no, learner_code) AS learner_id,
       learner_code, learner_name, batch_no
FROM candidates WHERE accepted
