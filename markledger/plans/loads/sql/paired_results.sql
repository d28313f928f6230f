${scored_results},
paired_results AS (
    SELECT s.*, assessment_id, learner_id, coalesce(unrounded >= pass_score, false) AS passed
    FROM scored_results s
    JOIN assessments USING (assessment_name)
    JOIN learners USING (learner_code)
)
