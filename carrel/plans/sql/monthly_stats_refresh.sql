WITH latest AS (
    SELECT DISTINCT ON (loan_id) * FROM loan_changes ORDER BY change_id DESC
),
states AS (
    SELECT false AS is_after, * FROM loans
    UNION ALL
    SELECT true, * FROM loans ANTI JOIN latest USING (loan_id)
    UNION ALL
    SELECT true, loan_id, book_id, member_id, start_date, end_date FROM latest WHERE op <> 'delete'
)
SELECT
    year(start_date)::INT AS year,
    month(start_date)::INT AS month,
    count(*) FILTER (NOT is_after) AS loans_before,
    count(*) FILTER (is_after) AS loans,
    count(DISTINCT member_id) FILTER (is_after) AS active_members,
    count(DISTINCT book_id) FILTER (is_after) AS books_borrowed,
    bool_or(loan_id IN (SELECT loan_id FROM loan_changes)) AS refreshed
FROM states
WHERE start_date IS NOT NULL
GROUP BY year, month
