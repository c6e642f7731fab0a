WITH latest AS (
    SELECT DISTINCT ON (loan_id) * FROM loan_changes ORDER BY change_id DESC
), later AS (
    SELECT * FROM loans ANTI JOIN latest USING (loan_id)
    UNION ALL
    SELECT loan_id, book_id, member_id, start_date, end_date FROM latest WHERE op <> 'delete'
)
SELECT new.loan_id, if(old.loan_id IS NULL, 'insert', 'update') AS op, new.* EXCLUDE (loan_id),
    CASE WHEN old.loan_id IS NOT NULL THEN concat_ws(',',
        CASE WHEN old.book_id IS DISTINCT FROM new.book_id THEN 'book_id' END,
        CASE WHEN old.member_id IS DISTINCT FROM new.member_id THEN 'member_id' END,
        CASE WHEN old.start_date IS DISTINCT FROM new.start_date THEN 'start_date' END,
        CASE WHEN old.end_date IS DISTINCT FROM new.end_date THEN 'end_date' END
    ) END AS changed_columns
FROM (FROM later EXCEPT FROM loans) AS new LEFT JOIN loans AS old ON old.loan_id = new.loan_id
UNION ALL
SELECT loan_id, 'delete', NULL, NULL, NULL, NULL, NULL FROM loans ANTI JOIN later USING (loan_id)
