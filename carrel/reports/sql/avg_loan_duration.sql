SELECT sign(days) * ((200 * abs(days) + finished) // nullif(2 * finished, 0)) / 100 AS avg_days
FROM (
    SELECT sum(end_date - start_date) AS days, count(end_date - start_date) AS finished FROM loans
)
