WITH totals AS (
    SELECT count(*) AS loans, count(DISTINCT [member_id]) AS borrowers FROM loans
)
SELECT (20000 * loans + borrowers) // nullif(2 * borrowers, 0) / 10000 AS avg_loans FROM totals
