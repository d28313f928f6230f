WITH ${usable_results},
compared AS (
    SELECT own.assessment_id, own.share, avg(other.share) AS rest_mean
    FROM usable_results own
    JOIN usable_results other ON other.learner_id = own.learner_id AND other.result_id <> own.result_id
    GROUP BY own.result_id, own.assessment_id, own.share
)
SELECT assessment_id, count(*) AS compared_results,
       if(max(share) > min(share) AND max(rest_mean) - min(rest_mean) > 1e-10, corr(share, rest_mean), NULL)
           AS discrimination
FROM compared
GROUP BY assessment_id
HAVING count(*) >= 10
