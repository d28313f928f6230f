WITH twins AS (
    SELECT learner_id, learner_code, lower(trim(learner_code, ' ')) AS plain_code,
           min(learner_id) OVER (PARTITION BY plain_code) AS main_learner_id
    FROM learners
    QUALIFY count(*) OVER (PARTITION BY plain_code) > 1
),
sittings AS (
    SELECT learner_id, count(*) OVER (PARTITION BY plain_code, assessment_id) AS members
    FROM twins JOIN assessment_results USING (learner_id)
)
SELECT learner_id, learner_code, plain_code, main_learner_id,
       count(members) AS result_count, count(*) FILTER (members > 1) AS clashing_results
FROM twins LEFT JOIN sittings USING (learner_id)
GROUP BY ALL
