SELECT *
FROM loans l
WHERE NOT EXISTS (
    SELECT 1
    FROM loans twin
    WHERE twin.member_id = l.member_id
        AND twin.book_id = l.book_id
        AND twin.start_date = l.start_date
        AND twin.loan_id < l.loan_id
)
