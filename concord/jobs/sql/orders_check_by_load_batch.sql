-- Target rows, failing rows and target-only rows of the orders check per load batch.
WITH r AS ({orders_check_rows})
SELECT batch AS etl_batch_id, CAST(count(*) AS BIGINT) AS compared_rows,
       CAST(count(*) FILTER (WHERE fails) AS BIGINT) AS mismatch_count,
       CAST(count(*) FILTER (WHERE NOT has_s) AS BIGINT) AS target_only_rows
FROM r GROUP BY batch
