WITH ${paired_results}
SELECT assessment_id, learner_id, count(*) AS row_count, min(batch_no) AS first_batch_no
FROM paired_results ANTI JOIN assessment_results USING (assessment_id, learner_id)
GROUP BY ALL
