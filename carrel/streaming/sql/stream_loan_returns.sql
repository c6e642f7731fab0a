SELECT DISTINCT
    taken.change_id AS checkout_id,
    back.change_id AS return_id,
    loan_id,
    taken.member_id,
    taken.book_id,
    (epoch_us(back.changed_at) - epoch_us(taken.changed_at)) // 1000000 AS seconds_out
FROM loan_changes taken JOIN loan_changes back USING (loan_id)
WHERE taken.op = 'insert'
    AND back.op = 'update'
    AND back.end_date = (back.changed_at AT TIME ZONE 'UTC')::DATE
    AND back.changed_at BETWEEN taken.changed_at AND taken.changed_at + INTERVAL (180 * 24) HOUR
