SELECT
    loan_id,
    member_id,
    name AS member,
    book_id,
    title,
    start_date,
    (DATE '2025-10-01' - start_date)::INT AS days_out
FROM loans LEFT JOIN members USING (member_id) LEFT JOIN books USING (book_id)
WHERE end_date IS NULL AND days_out > 180
