WITH latest AS (
    SELECT DISTINCT ON (loan_id) * FROM loan_changes ORDER BY change_id DESC
), merged AS (
    SELECT * FROM loans ANTI JOIN latest USING (loan_id)
    UNION ALL
    SELECT loan_id, book_id, member_id, start_date, end_date FROM latest WHERE op <> 'delete'
)
SELECT
    CASE WHEN grouping(member_id) = 0 THEN 'member' WHEN grouping(book_id) = 0 THEN 'book'
        ELSE 'dates' END AS index_name,
    member_id, book_id, start_date, end_date,
    count(*) AS loans, count(*) - count(end_date) AS open_loans, max(loan_id) AS last_loan_id
FROM merged
GROUP BY GROUPING SETS ((member_id), (book_id), (start_date, end_date))
