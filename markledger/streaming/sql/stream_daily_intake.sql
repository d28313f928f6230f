WITH ${scored_results}
SELECT entered_at::DATE AS entry_date, count(*) AS row_count,
       count(*) FILTER (assessment_name IS NULL OR learner_code IS NULL) AS missing_keys,
       count(*) FILTER (score IS NULL) AS bad_scores,
       min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM (SELECT DISTINCT * FROM scored_results)
GROUP BY entry_date
