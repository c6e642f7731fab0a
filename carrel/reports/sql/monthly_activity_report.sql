WITH dated AS (
    SELECT *, month(start_date) AS month FROM loans WHERE year(start_date) = 2025
),
leaders AS (
    SELECT month, book_id, count(*) AS n
    FROM dated
    GROUP BY month, book_id
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY n DESC, book_id NULLS FIRST) <= 3
),
labels AS (
    SELECT DISTINCT month, n, title || ' (' || n || ')' AS label
    FROM leaders JOIN books USING (book_id)
),
figures AS (
    SELECT month::INT AS month, count(loan_id) AS loans, count(DISTINCT member_id) AS members
    FROM range(1, 4) calendar(month) LEFT JOIN dated USING (month)
    GROUP BY month
)
SELECT
    2025 AS year,
    month,
    ['Janvier', 'Février', 'Mars'][month] AS month_name,
    loans,
    members AS active_members,
    coalesce((200 * loans + members) // nullif(2 * members, 0) / 100, 0) AS loans_per_member,
    CASE
        WHEN loans = 0 THEN 'Aucune activité'
        WHEN loans < 10 THEN 'Faible activité'
        WHEN loans < 50 THEN 'Activité modérée'
        ELSE 'Forte activité'
    END AS activity_level,
    (
        SELECT coalesce(string_agg(label, ' | ' ORDER BY n DESC, label), 'N/A')
        FROM labels
        WHERE labels.month = figures.month
    ) AS top_books
FROM figures
ORDER BY month
