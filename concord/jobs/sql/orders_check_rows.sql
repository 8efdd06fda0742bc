-- Aligned rows of the keyed orders check (target wh_orders left-joined to source nw_orders on
-- the order id) with one equality flag per compared column under trimmed-text equality:
-- numbers and times by value, text with outer Unicode whitespace removed, null equal to null.
WITH t AS (SELECT * FROM wh_orders),
s AS (SELECT *, TRUE AS present FROM nw_orders),
j AS (
  SELECT t.orderid, t.shipcountry AS grp, t.etl_batch_id AS batch, COALESCE(s.present, FALSE) AS has_s,
    regexp_replace(s.CustomerID, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')
      IS NOT DISTINCT FROM regexp_replace(t.customerid, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g') AS e_customerid,
    s.EmployeeID IS NOT DISTINCT FROM t.employeeid AS e_employeeid,
    s.OrderDate IS NOT DISTINCT FROM t.orderdate AS e_orderdate,
    s.RequiredDate IS NOT DISTINCT FROM t.requireddate AS e_requireddate,
    s.ShippedDate IS NOT DISTINCT FROM t.shippeddate AS e_shippeddate,
    s.ShipVia IS NOT DISTINCT FROM t.shipvia AS e_shipvia,
    CAST(s.Freight AS DOUBLE) IS NOT DISTINCT FROM t.freight AS e_freight,
    regexp_replace(s.ShipName, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')
      IS NOT DISTINCT FROM regexp_replace(t.shipname, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g') AS e_shipname,
    regexp_replace(s.ShipAddress, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')
      IS NOT DISTINCT FROM regexp_replace(t.shipaddress, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g') AS e_shipaddress,
    regexp_replace(s.ShipCity, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')
      IS NOT DISTINCT FROM regexp_replace(t.shipcity, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g') AS e_shipcity,
    regexp_replace(s.ShipRegion, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')
      IS NOT DISTINCT FROM regexp_replace(t.shipregion, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g') AS e_shipregion,
    regexp_replace(s.ShipPostalCode, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')
      IS NOT DISTINCT FROM regexp_replace(t.shippostalcode, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g') AS e_shippostalcode,
    regexp_replace(s.ShipCountry, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')
      IS NOT DISTINCT FROM regexp_replace(t.shipcountry, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g') AS e_shipcountry
  FROM t LEFT JOIN s ON s.OrderID = t.orderid)
SELECT *, NOT has_s OR NOT (e_customerid AND e_employeeid AND e_orderdate AND e_requireddate
  AND e_shippeddate AND e_shipvia AND e_freight AND e_shipname AND e_shipaddress AND e_shipcity
  AND e_shipregion AND e_shippostalcode AND e_shipcountry) AS fails
FROM j
