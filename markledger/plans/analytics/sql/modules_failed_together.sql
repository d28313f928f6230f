WITH failures AS (
    SELECT DISTINCT learner_id, module_code AS code
    FROM learning_modules JOIN assessments USING (module_id) JOIN assessment_results USING (assessment_id)
    WHERE NOT passed
),
shares AS (
    SELECT *, count(DISTINCT learner_id) OVER () AS failing, count(*) OVER (PARTITION BY code) / failing AS share
    FROM failures
),
pairs AS (
    SELECT 2 AS set_size, a.code AS module_code_a, b.code AS module_code_b, NULL::VARCHAR AS module_code_c,
           a.learner_id, a.failing, a.share * b.share AS expected
    FROM shares a JOIN shares b ON a.learner_id = b.learner_id AND a.code < b.code
),
triples AS (
    SELECT 3, module_code_a, module_code_b, c.code, p.learner_id, p.failing, expected * c.share
    FROM pairs p JOIN shares c ON c.learner_id = p.learner_id AND module_code_b < c.code
)
SELECT set_size, module_code_a, module_code_b, module_code_c, count(*) AS learner_count,
       count(*) / any_value(failing * expected) AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2 AND 1000 * count(*) >= any_value(failing)
