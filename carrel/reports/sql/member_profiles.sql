WITH totals AS (
    SELECT
        member_id,
        name AS member,
        count(loan_id) AS loans,
        count(DISTINCT book_id) AS books,
        count(loan_id) FILTER (end_date IS NULL) AS open_loans,
        min(start_date) AS first_loan,
        max(start_date) AS last_loan,
        sum(end_date - start_date) AS days,
        count(end_date - start_date) AS finished
    FROM members LEFT JOIN loans USING (member_id)
    GROUP BY ALL
),
favorites AS (
    SELECT member_id, author_id AS favorite_author_id
    FROM loans JOIN books USING (book_id)
    WHERE author_id IS NOT NULL
    GROUP BY member_id, author_id
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, author_id) = 1
)
SELECT
    totals.* EXCLUDE (days, finished),
    sign(days) * ((200 * abs(days) + finished) // nullif(2 * finished, 0)) / 100 AS avg_days,
    favorite_author_id
FROM totals LEFT JOIN favorites USING (member_id)
