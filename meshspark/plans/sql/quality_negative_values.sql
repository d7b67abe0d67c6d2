-- Share of negative values per numeric column of purchases.
SELECT 'sale_id_negative_values' AS metric, count_if(sale_id < 0) / nullif(count(*), 0) AS value FROM purchases
UNION ALL SELECT 'amount_negative_values', count_if(amount < 0) / nullif(count(*), 0) FROM purchases
