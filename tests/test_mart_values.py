"""The four marts hold the values worked out by hand from a few rows made up for the test."""

from datetime import datetime
from decimal import Decimal

from concord.plans import marts

DAY = datetime(2020, 5, 1)


def test_marts_by_hand(spark):
    frame = spark.createDataFrame
    ship = ("ship", "road", "town", None, "0123", "land")
    src = marts.Sources(
        orders=frame([(1, "C1", 7, DAY, DAY, None, 3, Decimal("2.5000"), *ship), (2, "c1", 7, DAY, DAY, DAY, 3, Decimal(1), *ship),
                      (3, "C1", 7, DAY, DAY, DAY, 9, Decimal(1), *ship)],
                     "OrderID bigint, CustomerID string, EmployeeID bigint, OrderDate timestamp_ntz, RequiredDate timestamp_ntz, "
                     "ShippedDate timestamp_ntz, ShipVia bigint, Freight decimal(19,4), ShipName string, ShipAddress string, "
                     "ShipCity string, ShipRegion string, ShipPostalCode string, ShipCountry string"),
        shippers=frame([(3, "S")], "ShipperID bigint, CompanyName string"),
        customers=frame([("C1", "Firm ", "a", "b", None, "c", "d")], "CustomerID string, CompanyName string, Address string, "
                        "City string, Region string, PostalCode string, Country string"),
        employees=frame([(7, None, "Ann")], "EmployeeID bigint, LastName string, FirstName string"),
        order_details=frame([(1, 5, Decimal("1.2500"), 3, 0.05), (1, 5, Decimal("1.2500"), 3, 0.05), (1, 6, Decimal(1), 1, 0.0),
                             (2, 5, Decimal(2), 1, 0.0), (3, 5, Decimal(2), 1, 0.0)],
                            "OrderID bigint, ProductID bigint, UnitPrice decimal(19,4), Quantity int, Discount float"),
        products=frame([(5, "Tea", 1), (8, "Ale", None), (9, "Rye", 4)], "ProductID bigint, ProductName string, CategoryID bigint"),
        categories=frame([(1, "Drinks")], "CategoryID bigint, CategoryName string"),
        territories=frame([("01", "North ", 1), ("02", "South", 7), ("03", "West", None)],
                          "TerritoryID string, TerritoryDescription string, RegionID bigint"),
        regions=frame([(1, "Up ")], "RegionID bigint, RegionDescription string"))
    # An unknown customer (also by case), shipper or product drops a line; equal rows appear once.
    (line,) = marts.build_fact_invoice(src).collect()
    assert (line.OrderID, line.ProductName, line.Salesperson, line.CompanyName, line.ExtendedPrice, line.Freight, line.ShippedDate) == (
        1, "Tea", "Ann ", "Firm ", 3.5625, Decimal("2.5000"), None)
    assert sorted((r.OrderID, r.ProductName, r.ExtendedPrice) for r in marts.build_fact_order_details_extended(src).collect()) == [
        (1, "Tea", 3.56), (2, "Tea", 2.0), (3, "Tea", 2.0)]
    assert [tuple(r) for r in marts.build_dim_products(src).collect()] == [(5, "Tea", 1, "Drinks")]
    assert sorted(map(tuple, marts.build_dim_demography(src).collect())) == [
        ("01", "North ", 1, "Up "), ("02", "South", 7, None), ("03", "West", None, None)]
