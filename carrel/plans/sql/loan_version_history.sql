WITH versions AS (
    SELECT *, false AS deleted FROM loans
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (op), false AS deleted FROM loan_changes WHERE op <> 'delete'
    UNION ALL BY NAME
    SELECT DISTINCT change_id, loan_id, changed_at, true AS deleted
    FROM loan_changes
    WHERE op = 'delete'
)
SELECT
    loan_id,
    row_number() OVER history AS version,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER history AS valid_to,
    deleted,
    book_id,
    member_id,
    start_date,
    end_date
FROM versions
WINDOW history AS (PARTITION BY loan_id ORDER BY change_id NULLS FIRST)
