-- One-row verdict of the keyed orders check: STOPPED on a null or repeated key on either side.
WITH r AS ({orders_check_rows}),
bad AS (SELECT (SELECT count(*) FROM nw_orders WHERE OrderID IS NULL)
             + (SELECT count(*) FROM wh_orders WHERE orderid IS NULL)
             + (SELECT count(*) FROM (SELECT OrderID FROM nw_orders GROUP BY 1 HAVING count(*) > 1))
             + (SELECT count(*) FROM (SELECT orderid FROM wh_orders GROUP BY 1 HAVING count(*) > 1)) AS n),
agg AS (SELECT count(*) AS rows, count(*) FILTER (WHERE fails) AS fails,
               count(*) FILTER (WHERE NOT has_s) AS t_only FROM r),
so AS (SELECT count(*) AS n FROM nw_orders s WHERE NOT EXISTS (SELECT 1 FROM wh_orders t WHERE t.orderid = s.OrderID))
SELECT CASE WHEN bad.n > 0 THEN 'STOPPED' ELSE 'SUCCESS' END AS execution_status,
       CASE WHEN bad.n > 0 THEN NULL WHEN agg.fails = 0 THEN 'PASS' ELSE 'FAIL' END AS test_result,
       CASE WHEN bad.n > 0 THEN NULL ELSE CAST(agg.rows AS BIGINT) END AS compared_rows,
       CASE WHEN bad.n > 0 THEN NULL ELSE 13 END AS compared_columns,
       CASE WHEN bad.n > 0 THEN NULL ELSE CAST(agg.fails AS BIGINT) END AS mismatch_count,
       CASE WHEN bad.n > 0 THEN NULL ELSE CAST(so.n AS BIGINT) END AS source_only_rows,
       CASE WHEN bad.n > 0 THEN NULL ELSE CAST(agg.t_only AS BIGINT) END AS target_only_rows
FROM bad, agg, so
