-- Failing cells per compared column of the keyed orders check.
WITH r AS ({orders_check_rows}),
c AS (
  SELECT 'customerid' AS column_name, count(*) FILTER (WHERE NOT has_s OR NOT e_customerid) AS n FROM r
  UNION ALL SELECT 'employeeid', count(*) FILTER (WHERE NOT has_s OR NOT e_employeeid) FROM r
  UNION ALL SELECT 'orderdate', count(*) FILTER (WHERE NOT has_s OR NOT e_orderdate) FROM r
  UNION ALL SELECT 'requireddate', count(*) FILTER (WHERE NOT has_s OR NOT e_requireddate) FROM r
  UNION ALL SELECT 'shippeddate', count(*) FILTER (WHERE NOT has_s OR NOT e_shippeddate) FROM r
  UNION ALL SELECT 'shipvia', count(*) FILTER (WHERE NOT has_s OR NOT e_shipvia) FROM r
  UNION ALL SELECT 'freight', count(*) FILTER (WHERE NOT has_s OR NOT e_freight) FROM r
  UNION ALL SELECT 'shipname', count(*) FILTER (WHERE NOT has_s OR NOT e_shipname) FROM r
  UNION ALL SELECT 'shipaddress', count(*) FILTER (WHERE NOT has_s OR NOT e_shipaddress) FROM r
  UNION ALL SELECT 'shipcity', count(*) FILTER (WHERE NOT has_s OR NOT e_shipcity) FROM r
  UNION ALL SELECT 'shipregion', count(*) FILTER (WHERE NOT has_s OR NOT e_shipregion) FROM r
  UNION ALL SELECT 'shippostalcode', count(*) FILTER (WHERE NOT has_s OR NOT e_shippostalcode) FROM r
  UNION ALL SELECT 'shipcountry', count(*) FILTER (WHERE NOT has_s OR NOT e_shipcountry) FROM r)
SELECT column_name, CAST(n AS BIGINT) AS mismatch_count, n = 0 AS matches FROM c
