WITH counted AS (
    SELECT book_id, title, date_trunc('month', start_date) AS first_day, count(*) AS loans
    FROM loans JOIN books USING (book_id)
    GROUP BY ALL
),
gains AS (
    SELECT
        month(this.first_day)::INT AS month,
        this.book_id,
        this.title,
        this.loans,
        coalesce(earlier.loans, 0) AS prev_loans,
        this.loans - prev_loans AS gain
    FROM counted this
    LEFT JOIN counted earlier
        ON earlier.book_id = this.book_id AND earlier.first_day = this.first_day - INTERVAL 1 MONTH
    WHERE year(this.first_day) = 2025
)
SELECT
    month,
    row_number() OVER (PARTITION BY month ORDER BY gain DESC, book_id)::INT AS rank,
    * EXCLUDE (month)
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
ORDER BY month, rank
