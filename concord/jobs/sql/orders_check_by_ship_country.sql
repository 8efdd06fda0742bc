-- Target rows and failing rows of the orders check per ship country of the target row.
WITH r AS ({orders_check_rows})
SELECT grp AS shipcountry, CAST(count(*) AS BIGINT) AS compared_rows,
       CAST(count(*) FILTER (WHERE fails) AS BIGINT) AS mismatch_count
FROM r GROUP BY grp
