SELECT
    date_trunc('hour', utc) AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS changes,
    count(*) FILTER (op = 'insert') AS checkouts,
    count(*) FILTER (op = 'update' AND end_date = utc::DATE) AS returns,
    count(*) FILTER (op = 'delete') AS cancellations
FROM (SELECT DISTINCT *, changed_at AT TIME ZONE 'UTC' AS utc FROM loan_changes)
GROUP BY ALL
