WITH counted AS (
    SELECT book_id, count(loan_id) AS loans FROM books LEFT JOIN loans USING (book_id) GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER demand AS rank,
        (sum(loans) OVER demand)::BIGINT AS running_loans,
        sum(loans) OVER () AS total
    FROM counted
    WINDOW demand AS (ORDER BY loans DESC, book_id)
)
SELECT * EXCLUDE (total), (20000 * running_loans + total) // nullif(2 * total, 0) / 100
    AS running_pct
FROM ranked
