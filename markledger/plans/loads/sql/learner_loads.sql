learner_candidates AS (
    WITH RECURSIVE offers AS (
        SELECT *, learner_code AS load_key, true AS must_be_unique,
               (length(learner_code) <= 20 AND length(learner_name) <= 100) IS NOT TRUE AS faulty
        FROM staged_learners ANTI JOIN learners USING (learner_code)
    ),
    ${replayed_offers}
),
added_learners AS (
    SELECT (SELECT coalesce(max(learner_id), 0) FROM learners)
               + row_number() OVER (ORDER BY batch_no, learner_code) AS learner_id,
           learner_code, learner_name, batch_no
    FROM learner_candidates WHERE accepted
)
