SELECT row_number() OVER (ORDER BY count(*) DESC, state NULLS FIRST)::INT AS position,
       state, count(*) AS tx_count, sum(amount_inr) AS total_amount
FROM ledger GROUP BY state QUALIFY position <= 10
