-- Expects known_assessments and known_learners, whose batch_no is null for those stored from the start.
${scored_results},
matched_results AS (
    SELECT s.*, a.assessment_id, l.learner_id, s.unrounded >= a.pass_score AS passed
    FROM (SELECT *, row_number() OVER () AS row_no FROM scored_results) s
    JOIN known_assessments a ON a.assessment_name = s.assessment_name AND (a.batch_no > s.batch_no) IS NOT TRUE
    JOIN known_learners l ON l.learner_code = s.learner_code AND (l.batch_no > s.batch_no) IS NOT TRUE
),
result_candidates AS (
    WITH RECURSIVE offers AS (
        SELECT *, concat(assessment_id, '/', learner_id) AS load_key, true AS must_be_unique, score IS NULL AS faulty
        FROM matched_results ANTI JOIN assessment_results USING (assessment_id, learner_id)
    ),
    ${replayed_offers}
),
added_results AS (
    SELECT (SELECT coalesce(max(result_id), 0) FROM assessment_results)
               + row_number() OVER (ORDER BY batch_no, assessment_id, learner_id) AS result_id,
           assessment_id, learner_id, score, passed, batch_no
    FROM result_candidates WHERE accepted
)
