-- Expects offers(batch_no, load_key, faulty, must_be_unique, ...): staged rows whose key is not stored.
-- Replays the deliveries one step at a time, and returns the candidates of each with its verdict.
offered_keys AS (
    SELECT batch_no, load_key, bool_or(faulty) OR count(*) FILTER (must_be_unique) > 1 AS spoils,
           list(batch_no) OVER (PARTITION BY load_key) AS holders
    FROM offers
    GROUP BY batch_no, load_key
),
steps AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS step FROM offered_keys GROUP BY batch_no
),
replay(step, accepted_batches) AS (
    SELECT 0::BIGINT, []::INTEGER[]
    UNION ALL
    SELECT s.step, if(
        EXISTS (
            FROM offered_keys k
            WHERE k.batch_no = s.batch_no AND k.spoils AND NOT list_has_any(k.holders, r.accepted_batches)
        ),
        r.accepted_batches,
        list_append(r.accepted_batches, s.batch_no)
    )
    FROM replay r JOIN steps s ON s.step = r.step + 1
),
accepted AS (SELECT DISTINCT unnest(accepted_batches) AS batch_no FROM replay)
SELECT o.*, o.batch_no IN (FROM accepted) AS accepted
FROM offers o
ANTI JOIN (FROM offered_keys SEMI JOIN accepted USING (batch_no)) earlier
    ON earlier.load_key = o.load_key AND earlier.batch_no < o.batch_no
