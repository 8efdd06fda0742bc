-- Order-line keys held by more than one line, with the number of different full rows among them.
SELECT OrderID, ProductID, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT (UnitPrice, Quantity, Discount)) AS BIGINT) AS distinct_rows,
       count(DISTINCT (UnitPrice, Quantity, Discount)) > 1 AS conflicting
FROM nw_order_details GROUP BY OrderID, ProductID HAVING count(*) > 1
