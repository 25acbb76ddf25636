SELECT state, sum(rupees)::DOUBLE AS sip_amount,
       row_number() OVER (ORDER BY sum(rupees), state)::INT AS position
FROM sips WHERE state IS NOT NULL GROUP BY state
