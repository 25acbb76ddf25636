SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       sum(amount_inr) AS sip_amount, strftime(transaction_date, '%Y-%m') AS period
FROM sips GROUP BY ALL
