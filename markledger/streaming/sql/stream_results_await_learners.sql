WITH matched AS (
    SELECT assessment_name, learner_code, score, entered_at,
           (SELECT min(e.entered_at) FROM staged_learners e
            WHERE e.learner_code = r.learner_code AND e.entered_at <= r.entered_at + INTERVAL 720 HOUR) AS enrolled_at
    FROM staged_results r ANTI JOIN learners USING (learner_code)
    WHERE learner_code IS NOT NULL AND entered_at IS NOT NULL
)
SELECT *, CASE WHEN enrolled_at IS NULL THEN 'expired' WHEN enrolled_at > entered_at THEN 'released' ELSE 'ready' END
              AS outcome
FROM matched
