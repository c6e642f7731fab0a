WITH borrowers AS (
    SELECT member_id, count(*) AS loans, max(start_date) AS last_loan FROM loans GROUP BY ALL
),
writers AS (
    SELECT
        author_id,
        author_id IN (SELECT author_id FROM authors) AS known,
        count(DISTINCT book_id) AS books,
        count(loan_id) AS loans
    FROM books LEFT JOIN loans USING (book_id)
    GROUP BY author_id
),
row_counts AS (
    SELECT
        1 AS member_count,
        1 AS avg_loans_per_member,
        1 AS catalog_summary,
        1 AS catalog_utilization,
        1 AS never_borrowed_summary,
        1 AS avg_loan_duration,
        (SELECT count(*) FROM borrowers) AS loans_by_member_id,
        (SELECT count(*) FROM borrowers WHERE loans >= 3) AS frequent_borrowers,
        (SELECT count(*) FROM members) AS loans_by_member,
        (SELECT least(count(*), 3) FROM members JOIN borrowers USING (member_id)) AS top_members,
        (
            SELECT count(*)
            FROM members LEFT JOIN borrowers USING (member_id)
            WHERE last_loan IS NULL OR DATE '2025-10-01' - last_loan > 180
        ) AS inactive_members,
        (SELECT count(*) FROM writers) AS books_by_author_id,
        (SELECT count(*) FROM writers WHERE known) AS books_by_author,
        (SELECT count(*) FROM writers WHERE books > 1) AS prolific_author_ids,
        (SELECT count(*) FROM writers WHERE known AND books > 1) AS prolific_authors,
        (SELECT count(*) FROM writers WHERE known) AS loans_by_author,
        (SELECT count(*) FROM writers WHERE known AND loans > 2 * books) AS high_demand_authors,
        (
            SELECT count(*)
            FROM books JOIN authors USING (author_id) ANTI JOIN loans USING (book_id)
        ) AS never_borrowed_books,
        (SELECT count(DISTINCT [dayofweek(start_date)]) FROM loans) AS loans_by_weekday,
        (
            SELECT count(DISTINCT month(start_date)) FROM loans WHERE year(start_date) = 2025
        ) AS current_year_by_month,
        (SELECT count(DISTINCT [date_trunc('month', start_date)]) FROM loans) AS monthly_trend
)
SELECT report, row_count FROM row_counts UNPIVOT (row_count FOR report IN (COLUMNS(*)))
