SELECT
    start_date AS day,
    count(*) AS loans,
    string_agg(DISTINCT name, ', ' ORDER BY name) AS member_names
FROM loans JOIN members USING (member_id)
WHERE start_date BETWEEN '2025-01-01' AND '2025-01-31'
GROUP BY ALL
ORDER BY day
