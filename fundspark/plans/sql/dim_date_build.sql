SELECT date_id, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       quarter(date)::INT AS quarter
FROM dates
