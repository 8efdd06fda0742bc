-- Order lines naming an order or a product that does not exist.
SELECT d.OrderID, d.ProductID,
       CASE WHEN o.OrderID IS NULL AND p.ProductID IS NULL THEN 'both'
            WHEN o.OrderID IS NULL THEN 'order' ELSE 'product' END AS missing,
       CAST(count(*) AS BIGINT) AS lines
FROM nw_order_details d
LEFT JOIN (SELECT DISTINCT OrderID FROM nw_orders) o ON d.OrderID = o.OrderID
LEFT JOIN (SELECT DISTINCT ProductID FROM nw_products) p ON d.ProductID = p.ProductID
WHERE o.OrderID IS NULL OR p.ProductID IS NULL
GROUP BY 1, 2, 3
