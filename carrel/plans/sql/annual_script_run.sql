WITH dated AS (
    SELECT *, month(start_date) AS month FROM loans WHERE year(start_date) = 2025
),
top_books AS (
    SELECT count(loan_id) AS n
    FROM books JOIN authors USING (author_id) LEFT JOIN dated USING (book_id)
    GROUP BY book_id
    ORDER BY n DESC
    LIMIT 10
)
SELECT 'year_coverage' AS report, 1 AS row_count, count(*) AS loans FROM dated
UNION ALL
SELECT 'monthly_report', 12, count(*) FROM dated
UNION ALL
SELECT 'selected_months_summary', count(DISTINCT month), count(*) FROM dated WHERE month <= 3
UNION ALL
SELECT 'daily_activity', count(DISTINCT start_date), count(*)
FROM dated JOIN members USING (member_id)
WHERE month = 1
UNION ALL
SELECT 'top_books_of_year', count(*), coalesce(sum(n), 0)::BIGINT FROM top_books
