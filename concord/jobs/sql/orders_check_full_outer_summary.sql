-- Verdict of the orders check under full alignment: source rows missing from the target fail too.
WITH r AS ({orders_check_rows}),
agg AS (SELECT count(*) AS rows, count(*) FILTER (WHERE fails) AS fails,
               count(*) FILTER (WHERE NOT has_s) AS t_only FROM r),
so AS (SELECT count(*) AS n FROM nw_orders s WHERE NOT EXISTS (SELECT 1 FROM wh_orders t WHERE t.orderid = s.OrderID))
SELECT 'SUCCESS' AS execution_status,
       CASE WHEN agg.fails + so.n = 0 THEN 'PASS' ELSE 'FAIL' END AS test_result,
       CAST(agg.rows + so.n AS BIGINT) AS compared_rows, 13 AS compared_columns,
       CAST(agg.fails + so.n AS BIGINT) AS mismatch_count, CAST(so.n AS BIGINT) AS source_only_rows,
       CAST(agg.t_only AS BIGINT) AS target_only_rows
FROM agg, so
