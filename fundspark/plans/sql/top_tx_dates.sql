SELECT row_number() OVER (ORDER BY sum(rupees) DESC, transaction_date)::INT AS position,
       transaction_date, count(*) AS tx_count, sum(rupees)::DOUBLE AS total_amount
FROM ledger GROUP BY transaction_date QUALIFY position <= 5
