-- Sales posted more than once and the extra payout (DuckDB).
SELECT transaction_id, any_value(seller_id) AS seller_id, any_value(month) AS month,
       any_value(net_payout) AS net_payout, CAST(count(*) AS BIGINT) AS postings,
       CAST(any_value(net_payout) * (count(*) - 1) AS DECIMAL(38,2)) AS extra_payout
FROM payout_ledger GROUP BY transaction_id HAVING count(*) > 1
ORDER BY extra_payout DESC, transaction_id
