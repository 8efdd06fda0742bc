-- Source and warehouse order rows per order month.
WITH s AS (SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS m, count(*) AS n FROM nw_orders GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', orderdate) AS DATE) AS m, count(*) AS n FROM wh_orders GROUP BY 1)
SELECT COALESCE(s.m, t.m) AS month, CAST(COALESCE(s.n, 0) AS BIGINT) AS source_rows,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS target_rows,
       CAST(COALESCE(t.n, 0) - COALESCE(s.n, 0) AS BIGINT) AS difference
FROM s FULL JOIN t ON s.m IS NOT DISTINCT FROM t.m
