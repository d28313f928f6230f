WITH ${paired_results},
winners AS (
    FROM paired_results ANTI JOIN assessment_results USING (assessment_id, learner_id)
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY assessment_id, learner_id ORDER BY batch_no, entered_at NULLS LAST, unrounded
    ) = 1
)
SELECT (SELECT coalesce(max(result_id), 0) FROM assessment_results)
           + row_number() OVER (ORDER BY assessment_id, learner_id) AS result_id,
       assessment_id, learner_id, score, passed, batch_no
FROM winners
