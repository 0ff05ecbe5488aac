SELECT (3 - bit_count(grouping(txn_year, bank, operation)))::INT AS depth, txn_year, bank,
       operation,
       count(*) AS txn_count, sum(cost) AS total_cost,
       sum(cost) / max(sum(cost)) OVER () AS cost_share
FROM (SELECT *, year(date)::INT AS txn_year FROM $priced_entries)
GROUP BY ROLLUP (txn_year, bank, operation)
HAVING count(*) > 0
