SELECT
    member_id,
    count(*) FILTER (expired IS NOT TRUE) AS live_loans,
    count(*) FILTER (expired) AS archived_loans,
    max(start_date) AS last_loan
FROM (SELECT *, DATE '2025-10-01' - end_date > 180 AS expired FROM loans)
GROUP BY member_id
