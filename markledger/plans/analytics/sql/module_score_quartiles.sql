SELECT module_code, count(*) AS result_count, min(score) AS lowest_score,
       quantile_cont(score::DOUBLE, 0.25)::DECIMAL(7, 4) AS lower_quartile,
       quantile_cont(score::DOUBLE, 0.5)::DECIMAL(7, 4) AS median_score,
       quantile_cont(score::DOUBLE, 0.75)::DECIMAL(7, 4) AS upper_quartile,
       max(score) AS highest_score, stddev_samp(score) AS score_stddev
FROM learning_modules JOIN assessments USING (module_id) JOIN assessment_results USING (assessment_id)
GROUP BY module_code
