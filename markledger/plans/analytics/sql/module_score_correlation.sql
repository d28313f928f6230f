WITH ${usable_results},
levels AS (
    SELECT learner_id, module_code, avg(share) AS level
    FROM usable_results JOIN learning_modules USING (module_id)
    GROUP BY ALL
)
SELECT a.module_code AS module_code_a, b.module_code AS module_code_b, count(*) AS shared_learners,
       avg(a.level) AS mean_percent_a, avg(b.level) AS mean_percent_b,
       if(least(max(a.level) - min(a.level), max(b.level) - min(b.level)) > 1e-10, corr(a.level, b.level), NULL)
           AS correlation
FROM levels a JOIN levels b ON a.learner_id = b.learner_id AND a.module_code < b.module_code
GROUP BY 1, 2
HAVING count(*) >= 30
