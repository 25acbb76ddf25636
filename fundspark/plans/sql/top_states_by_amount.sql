SELECT state, sum(rupees)::DOUBLE AS total_amount
FROM ledger GROUP BY state ORDER BY sum(rupees) DESC, state NULLS FIRST LIMIT 15
