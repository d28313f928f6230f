module_candidates AS (
    WITH RECURSIVE offers AS (
        SELECT *, module_code AS load_key, true AS must_be_unique,
               (length(module_code) <= 20 AND length(module_name) <= 100 AND length(topic_area) <= 100)
                   IS NOT TRUE AS faulty
        FROM staged_modules ANTI JOIN learning_modules USING (module_code)
    ),
    ${replayed_offers}
),
added_modules AS (
    SELECT (SELECT coalesce(max(module_id), 0) FROM learning_modules)
               + row_number() OVER (ORDER BY batch_no, module_code) AS module_id,
           module_code, module_name, topic_area, batch_no
    FROM module_candidates WHERE accepted
)
