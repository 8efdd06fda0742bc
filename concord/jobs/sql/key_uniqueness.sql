-- Rows, null keys, distinct keys and repeated keys of the main tables' business keys.
WITH p AS (
  SELECT 'nw_orders' AS table_name, 'OrderID' AS key_columns, count(*) AS rows,
         count(*) FILTER (WHERE OrderID IS NULL) AS null_key_rows, count(DISTINCT OrderID) AS distinct_keys,
         (SELECT count(*) FROM (SELECT OrderID FROM nw_orders WHERE OrderID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
  FROM nw_orders
  UNION ALL
  SELECT 'wh_orders', 'orderid', count(*), count(*) FILTER (WHERE orderid IS NULL), count(DISTINCT orderid),
         (SELECT count(*) FROM (SELECT orderid FROM wh_orders WHERE orderid IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  FROM wh_orders
  UNION ALL
  SELECT 'nw_order_details', 'OrderID,ProductID', count(*),
         count(*) FILTER (WHERE OrderID IS NULL OR ProductID IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT OrderID, ProductID FROM nw_order_details WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL)),
         (SELECT count(*) FROM (SELECT OrderID, ProductID FROM nw_order_details WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
  FROM nw_order_details
  UNION ALL
  SELECT 'nw_customers', 'CustomerID', count(*), count(*) FILTER (WHERE CustomerID IS NULL), count(DISTINCT CustomerID),
         (SELECT count(*) FROM (SELECT CustomerID FROM nw_customers WHERE CustomerID IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  FROM nw_customers)
SELECT table_name, key_columns, CAST(rows AS BIGINT) AS rows, CAST(null_key_rows AS BIGINT) AS null_key_rows,
       CAST(distinct_keys AS BIGINT) AS distinct_keys, CAST(repeated_keys AS BIGINT) AS repeated_keys,
       repeated_keys = 0 AND null_key_rows = 0 AS is_unique
FROM p
