-- The ledger as read back from its CSV export: the ledger itself (DuckDB).
SELECT * FROM payout_ledger
