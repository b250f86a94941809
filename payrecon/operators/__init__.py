"""DataFrame -> DataFrame operators: ledger posting, reports, risk, query bank,
dashboard datasets and data-quality audits. None of them starts a Spark job,
except the size check that decides whether a key set is broadcast
(``joins.broadcast_if_small``)."""
