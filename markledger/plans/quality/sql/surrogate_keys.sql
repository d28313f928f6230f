SELECT (SELECT coalesce(max(result_id), 0) FROM assessment_results) + row_number() OVER (
           ORDER BY assessment_id NULLS LAST, learner_id NULLS LAST, score NULLS LAST, passed NULLS LAST,
                    result_id NULLS LAST
       ) AS new_result_id,
       result_id AS old_result_id, assessment_id, learner_id, score, passed
FROM imported_results
