WITH ${paired_results}
SELECT result_id, assessment_id, learner_id, r.score AS stored_score,
       count(*) AS conflicting_rows, min(p.score) AS lowest_score, max(p.score) AS highest_score,
       bool_or(p.passed <> r.passed) AS flips_outcome
FROM paired_results p JOIN assessment_results r USING (assessment_id, learner_id)
WHERE p.score <> r.score
GROUP BY ALL
