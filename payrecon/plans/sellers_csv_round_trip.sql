-- The seller register as read back from its CSV export: the register itself (DuckDB).
SELECT * FROM sellers
