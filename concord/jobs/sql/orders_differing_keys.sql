-- Order keys whose rows differ between source and warehouse, and on which side they lie.
WITH r AS ({orders_check_rows})
SELECT orderid, CASE WHEN has_s THEN 'both' ELSE 'target_only' END AS side FROM r WHERE fails
UNION ALL
SELECT s.OrderID AS orderid, 'source_only' AS side FROM nw_orders s
WHERE NOT EXISTS (SELECT 1 FROM wh_orders t WHERE t.orderid = s.OrderID)
