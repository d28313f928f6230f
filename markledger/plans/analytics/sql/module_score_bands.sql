WITH banded AS (
    SELECT module_code, passed,
           if(max_score > 0 AND score BETWEEN 0 AND max_score,
              least((score * 1000)::BIGINT // (max_score * 100)::BIGINT, 9), -1) AS own_band,
           unnest(range(-1, 10))::INTEGER AS band
    FROM learning_modules JOIN assessments USING (module_id) JOIN assessment_results USING (assessment_id)
)
SELECT module_code, band,
       count(*) FILTER (own_band = band) AS result_count,
       count(*) FILTER (own_band = band AND passed) AS passed_count,
       (100000 * result_count // count(*) * 0.001)::DECIMAL(5, 2) AS share_percent
FROM banded
GROUP BY module_code, band
