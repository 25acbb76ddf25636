-- The mean is rounded half up in whole millionths, since decimals divide as doubles.
SELECT gender, count(*) AS tx_count, sum(rupees)::DOUBLE AS total_amount,
       ((sum(rupees) * 1000000)::HUGEINT + 5000 * tx_count) // (10000 * tx_count) / 100
           AS avg_amount
FROM ledger GROUP BY gender
