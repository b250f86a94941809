-- Postings stored in another month than the sale (DuckDB).
SELECT transaction_id, seller_id, transaction_date, strftime(transaction_date, '%Y-%m') AS sale_month, month,
       CAST((CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER))
            - (year(transaction_date) * 12 + month(transaction_date)) AS INTEGER) AS months_late,
       net_payout
FROM payout_ledger
WHERE month <> strftime(transaction_date, '%Y-%m')
