WITH ${paired_results},
candidates AS (
    SELECT *, count(*) OVER (PARTITION BY batch_no, assessment_id, learner_id) AS copies
    FROM paired_results ANTI JOIN assessment_results USING (assessment_id, learner_id)
),
events(batch_no, kind) AS (
    SELECT batch_no, 'staged' FROM staged_results
    UNION ALL SELECT batch_no, 'dropped'
        FROM staged_results ANTI JOIN paired_results USING (assessment_name, learner_code)
    UNION ALL SELECT batch_no, 'skipped'
        FROM paired_results SEMI JOIN assessment_results USING (assessment_id, learner_id)
    UNION ALL SELECT batch_no, 'candidate' FROM candidates
    UNION ALL SELECT batch_no, if(score_text IS NULL, 'null', 'invalid') FROM candidates WHERE score IS NULL
    UNION ALL SELECT batch_no, 'repeated' FROM candidates WHERE copies > 1
)
SELECT batch_no,
       count(*) FILTER (kind = 'staged') AS staged_rows,
       count(*) FILTER (kind = 'dropped') AS dropped_rows,
       count(*) FILTER (kind = 'skipped') AS skipped_pairs,
       count(*) FILTER (kind = 'candidate') AS candidate_pairs,
       count(*) FILTER (kind = 'null') AS null_scores,
       count(*) FILTER (kind = 'invalid') AS invalid_scores,
       count(*) FILTER (kind = 'repeated') AS repeated_pairs,
       null_scores + invalid_scores + repeated_pairs = 0 AS would_load
FROM events
GROUP BY batch_no
