"""concord: reconcile data loads with Spark.

Given a source and a target (tables, SQL extracts or delimited files), concord lines their
rows up by key or by sorted position, compares them column by column and reports a verdict
together with the rows and columns that differ.  It also builds and loads the order marts,
runs suites of checks described by a spec table and keeps a queryable run log.

Everything is expressed with DataFrame operations, so the work is partitioned, shuffled and
optimised by Spark; only specs and one-row summaries ever reach the Python driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
