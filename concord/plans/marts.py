"""The order marts: two facts and two dimensions built from the order-entry tables.

Join plan: the small lookup tables (shippers, employees, products, categories, regions, and
customers when proven small) are broadcast behind a row-count bound, so the only shuffle of
the large tables is the join of order lines with orders on OrderID.  Duplicate removal groups
by every column including OrderID, which that join already partitions on, so it adds no second
shuffle.  A hot product (one ProductID holding a tenth of all lines) meets its product row in a
broadcast join and never concentrates in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.money import extended_price, round_money
from concord.functions.text import concat_name

FACT_INVOICE_COLUMNS = [
    "ShipName", "ShipAddress", "ShipCity", "ShipRegion", "ShipPostalCode", "ShipCountry",
    "CustomerID", "CompanyName", "Address", "City", "Region", "PostalCode", "Country",
    "Salesperson", "OrderID", "OrderDate", "RequiredDate", "ShippedDate", "ProductID",
    "ProductName", "UnitPrice", "Quantity", "Discount", "ExtendedPrice", "Freight"]

# The keys each mart is checked on once loaded.
MART_KEYS = {
    "fact_invoice": ["OrderID", "ProductID"],
    "fact_order_details_extended": ["OrderID", "ProductID"],
    "dim_products": ["ProductID"],
    "dim_demography": ["TerritoryID"],
}


@dataclass
class Sources:
    """The order-entry tables the marts are built from."""

    orders: DataFrame
    shippers: DataFrame
    customers: DataFrame
    employees: DataFrame
    order_details: DataFrame
    products: DataFrame
    categories: DataFrame
    territories: DataFrame
    regions: DataFrame


def _invoice_orders(src: Sources, shippers, customers, employees) -> DataFrame:
    """Orders with a known shipper, customer and salesperson, with the invoice's order fields."""
    o = src.orders
    return (o.join(shippers, o["ShipVia"] == shippers["ShipperID"], "left_semi")
            .join(customers, "CustomerID")
            .join(employees, "EmployeeID"))


def _invoice_lookups(src: Sources) -> list[DataFrame]:
    """Shippers, customers, employees and products with the columns that the invoice needs."""
    return [
        src.shippers.select("ShipperID").distinct(),
        src.customers.select("CustomerID", "CompanyName", "Address", "City", "Region",
                             "PostalCode", "Country"),
        src.employees.select("EmployeeID", concat_name(F.col("FirstName"), F.col("LastName"))
                             .alias("Salesperson")),
        src.products.select("ProductID", "ProductName")]


def invoice_orders(src: Sources) -> DataFrame:
    """The orders that the invoice fact takes lines of, with every column that it has from them."""
    shippers, customers, employees, _ = _invoice_lookups(src)
    orders = _invoice_orders(src, shippers, customers, employees)
    return orders.select([c for c in FACT_INVOICE_COLUMNS if c in orders.columns])


def _invoice_select(joined: DataFrame) -> DataFrame:
    price = extended_price(F.col("UnitPrice"), F.col("Quantity"), F.col("Discount"))
    return joined.select(*[
        price.cast("double").alias(c) if c == "ExtendedPrice" else F.col(c)
        for c in FACT_INVOICE_COLUMNS])


def build_fact_invoice(src: Sources) -> DataFrame:
    """Invoice lines: ship-to, customer, salesperson, order, product and unrounded price."""
    shippers, customers, employees, products = _invoice_lookups(src)
    lines = src.order_details.join(products, "ProductID")
    orders = _invoice_orders(src, shippers, customers, employees)
    return _invoice_select(lines.join(orders, "OrderID")).distinct()


def build_fact_order_details_extended(src: Sources) -> DataFrame:
    """Order lines with product name and the extended price rounded to cents."""
    products = src.products.select("ProductID", "ProductName")
    price = round_money(extended_price(F.col("UnitPrice"), F.col("Quantity"), F.col("Discount")))
    return (src.order_details.join(products, "ProductID")
            .select("OrderID", "ProductID", "ProductName", "UnitPrice", "Quantity", "Discount",
                    price.cast("double").alias("ExtendedPrice"))
            .distinct())


def build_dim_products(src: Sources) -> DataFrame:
    """Every product column plus its category name; products without a known category drop."""
    categories = src.categories.select("CategoryID", "CategoryName")
    cols = [F.col(f"p.`{c}`") for c in src.products.columns]
    return (src.products.alias("p").join(categories.alias("c"), F.col("p.CategoryID") == F.col("c.CategoryID"))
            .select(*cols, F.col("c.CategoryName")).distinct())


def build_dim_demography(src: Sources) -> DataFrame:
    """Territories with their region description, null when the region is unknown."""
    regions = src.regions.select("RegionID", "RegionDescription")
    t = src.territories
    return (t.join(regions, t["RegionID"] == regions["RegionID"], "left")
            .select(t["TerritoryID"], t["TerritoryDescription"], t["RegionID"], regions["RegionDescription"]))


BUILDERS = {
    "fact_invoice": build_fact_invoice,
    "fact_order_details_extended": build_fact_order_details_extended,
    "dim_products": build_dim_products,
    "dim_demography": build_dim_demography,
}

ROW_LOSS_REASONS = ["no_order", "no_shipper", "no_customer", "no_employee", "no_product",
                    "repeat", "kept"]


def fact_invoice_row_loss(src: Sources) -> DataFrame:
    """Every order line counted once under the first reason it is missing from the invoice fact.

    Lookups are left joins with presence flags (broadcast when proven small), so each line keeps
    its identity.  One aggregation over the joined lines does all the counting: a dropped line
    groups under its reason alone, a passing line under its invoice columns, so kept lines are
    the passing groups and repeats the rest of their members.  All seven reasons are listed.
    """
    shippers, customers, employees, products = [
        src.shippers.select(F.col("ShipperID"), F.lit(True).alias("_ship")).distinct(),
        src.customers.select("CustomerID", "CompanyName", "Address", "City", "Region", "PostalCode",
                             "Country", F.lit(True).alias("_cust")),
        src.employees.select("EmployeeID", concat_name(F.col("FirstName"), F.col("LastName"))
                             .alias("Salesperson"), F.lit(True).alias("_emp")),
        src.products.select("ProductID", "ProductName", F.lit(True).alias("_prod"))]
    o = src.orders
    orders = (o.join(shippers, o["ShipVia"] == shippers["ShipperID"], "left")
              .join(customers, "CustomerID", "left")
              .join(employees, "EmployeeID", "left")
              .withColumn("_order", F.lit(True)).drop("ShipperID"))
    lines = src.order_details.join(products, "ProductID", "left").join(orders, "OrderID", "left")
    reason = (F.when(F.col("_order").isNull(), "no_order")
              .when(F.col("_ship").isNull(), "no_shipper")
              .when(F.col("_cust").isNull(), "no_customer")
              .when(F.col("_emp").isNull(), "no_employee")
              .when(F.col("_prod").isNull(), "no_product")
              .otherwise("pass"))
    price = extended_price(F.col("UnitPrice"), F.col("Quantity"), F.col("Discount")).cast("double")
    keyed = lines.select(reason.alias("_reason"), *[
        F.when(reason == "pass", price if c == "ExtendedPrice" else F.col(c)).alias(c)
        for c in FACT_INVOICE_COLUMNS])
    groups = keyed.groupBy("_reason", *FACT_INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_reason = groups.groupBy("_reason").agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("lines"))
    counted = per_reason.select(F.explode(F.when(
        F.col("_reason") == "pass",
        F.array(F.struct(F.lit("kept").alias("reason"), F.col("groups").alias("rows")),
                F.struct(F.lit("repeat").alias("reason"), (F.col("lines") - F.col("groups")).alias("rows"))))
        .otherwise(F.array(F.struct(F.col("_reason").alias("reason"), F.col("lines").alias("rows")))))
        .alias("r")).select("r.reason", F.col("r.rows").cast("long").alias("rows"))
    spark = src.orders.sparkSession
    all_reasons = spark.createDataFrame([(r, i) for i, r in enumerate(ROW_LOSS_REASONS)], "reason string, ord int")
    return (all_reasons.join(counted, "reason", "left")
            .select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "ord")
            .orderBy("ord").drop("ord"))


def orphan_order_lines(order_details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines naming an order or a product that does not exist, counted per (order, product)."""
    known_orders = orders.select("OrderID", F.lit(True).alias("_o")).distinct()
    known_products = products.select("ProductID", F.lit(True).alias("_p")).distinct()
    flagged = (order_details.select("OrderID", "ProductID")
               .join(known_products, "ProductID", "left").join(known_orders, "OrderID", "left"))
    missing = (F.when(F.col("_o").isNull() & F.col("_p").isNull(), "both")
               .when(F.col("_o").isNull(), "order").when(F.col("_p").isNull(), "product"))
    return (flagged.withColumn("missing", missing).filter(F.col("missing").isNotNull())
            .groupBy("OrderID", "ProductID", "missing").agg(F.count(F.lit(1)).cast("long").alias("lines")))


def duplicate_key_report(order_details: DataFrame, keys=("OrderID", "ProductID")) -> DataFrame:
    """Keys held by two or more lines: occurrences, distinct full rows, and whether they conflict."""
    row = F.struct(*[F.col(f"`{c}`") for c in order_details.columns])
    return (order_details.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("long").alias("occurrences"),
                 F.count_distinct(row).cast("long").alias("distinct_rows"))
            .filter(F.col("occurrences") > 1)
            .withColumn("conflicting", F.col("distinct_rows") > 1))


# Which mart's rows should find their key in which other mart.
MART_RELATIONS = [
    ("fact_invoice", "dim_products", ["ProductID"]),
    ("fact_order_details_extended", "dim_products", ["ProductID"]),
    ("fact_invoice", "fact_order_details_extended", ["OrderID", "ProductID"]),
    ("fact_order_details_extended", "fact_invoice", ["OrderID", "ProductID"]),
]


def orphan_keys(tables: dict[str, DataFrame], relations=MART_RELATIONS) -> DataFrame:
    """For each relation the rows of its first table, and those whose key no row of the second table has.

    Rows are counted by key before keys meet, so a key that a tenth of all rows share is one row there.
    Keys with a null match nothing.  Relations without orphans are listed with zeros.
    """
    found = []
    for name, other, keys in relations:
        held = tables[name].groupBy(*keys).agg(F.count("*").alias("n"))
        known = tables[other].select(*keys, F.lit(True).alias("known")).distinct()
        orphan = F.col("known").isNull()
        found.append(held.join(known, keys, "left").agg(
            F.lit(name).alias("from_table"), F.lit(other).alias("to_table"), F.lit(",".join(keys)).alias("key_columns"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys")))
    return reduce(DataFrame.unionByName, found)
