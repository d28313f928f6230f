WITH ${usable_results},
shares AS (
    SELECT module_id, learner_id, count(*) AS result_count,
           ((sum(score) * 10000000)::BIGINT // (sum(max_score) * 100)::BIGINT * 0.001)::DECIMAL(5, 2) AS marks_percent
    FROM usable_results
    GROUP BY module_id, learner_id
)
SELECT module_code, learner_code, learner_name, result_count, marks_percent,
       rank() OVER (PARTITION BY module_id ORDER BY marks_percent DESC) AS place
FROM shares JOIN learning_modules USING (module_id) JOIN learners USING (learner_id)
QUALIFY place <= 10
