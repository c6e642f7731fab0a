WITH latest AS (
    SELECT DISTINCT ON (loan_id) * FROM loan_changes ORDER BY change_id DESC
)
SELECT loan_id, book_id, member_id, start_date
FROM loans ANTI JOIN latest USING (loan_id)
WHERE end_date IS NULL
UNION ALL
SELECT loan_id, book_id, member_id, start_date FROM latest WHERE op <> 'delete' AND end_date IS NULL
