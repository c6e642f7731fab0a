SELECT member_id, count(*) AS loans, min(start_date) AS first_date, max(start_date) AS last_date
FROM loans
GROUP BY ALL
