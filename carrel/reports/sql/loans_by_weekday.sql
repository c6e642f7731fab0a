SELECT
    weekday,
    ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][weekday]
        AS weekday_name,
    loans,
    (200 * loans + days) // nullif(2 * days, 0) / 100 AS avg_per_day
FROM (
    SELECT
        (dayofweek(start_date) + 1)::INT AS weekday,
        count(*) AS loans,
        (SELECT count(DISTINCT start_date) FROM loans) AS days
    FROM loans
    GROUP BY weekday
)
ORDER BY weekday NULLS FIRST
