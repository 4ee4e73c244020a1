"""Reading and writing: source tables, delimited exports, the warehouse and the load ledger."""
