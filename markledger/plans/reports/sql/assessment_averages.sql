SELECT assessment_id, ((sum(score) * 10000000)::BIGINT // count(*) * 0.0000001)::DECIMAL(9, 6) AS average_score,
       pass_score, max_score
FROM assessment_results JOIN assessments USING (assessment_id)
GROUP BY ALL
