WITH latest AS (
    SELECT DISTINCT ON (loan_id) * FROM loan_changes ORDER BY change_id DESC
)
SELECT * FROM loans ANTI JOIN latest USING (loan_id)
UNION ALL
SELECT loan_id, book_id, member_id, start_date, end_date FROM latest WHERE op <> 'delete'
