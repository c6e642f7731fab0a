WITH of_year AS (
    SELECT count(*) AS loans FROM loans WHERE year(start_date) = 2025
),
attributed AS (
    SELECT * FROM books SEMI JOIN authors USING (author_id)
)
SELECT 'year_coverage' AS report, 'date' AS layout, 1::BIGINT AS row_count, loans FROM of_year
UNION ALL
SELECT 'monthly_report', 'date', 12, loans FROM of_year
UNION ALL
SELECT 'loans_by_member_id', 'member', count(DISTINCT [member_id]), count(*) FROM loans
UNION ALL
SELECT 'inactive_members', 'member', count(*), NULL
FROM members ANTI JOIN (FROM loans WHERE DATE '2025-10-01' - start_date <= 180) USING (member_id)
UNION ALL
SELECT 'loans_by_author', 'book', count(DISTINCT author_id), count(loan_id)
FROM attributed LEFT JOIN loans USING (book_id)
UNION ALL
SELECT 'never_borrowed_books', 'book', count(*), NULL
FROM attributed ANTI JOIN loans USING (book_id)
