"""Where checks read from and write to: named tables, SQL extracts, delimited extract lines,
table writes and the failing-row CSV export."""
