SELECT result_id, assessment_id, learner_id, score,
       count(*) OVER (PARTITION BY assessment_id) AS field_size,
       rank() OVER (PARTITION BY assessment_id ORDER BY score DESC) AS place,
       ((100000 * (rank() OVER (PARTITION BY assessment_id ORDER BY score) - 1)
         + 50000 * count(*) OVER (PARTITION BY assessment_id, score)) // field_size * 0.001)::DECIMAL(5, 2)
           AS percentile_rank
FROM assessment_results
