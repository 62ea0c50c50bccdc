-- Each event's typed fields and the first reason to reject it.
WITH trimmed AS (
    SELECT msg_unique_id_enrich, tbl_dt, trim(msisdn, ' ') AS number_text,
        trim(transaction_date_time, ' ') AS time_text, trim(charging_amount, ' ') AS amount_text
    FROM cis_cdr
)
SELECT msg_unique_id_enrich, tbl_dt,
    CASE WHEN regexp_full_match(number_text, '\+?[0-9]{10,15}') THEN ltrim(number_text, '+') END AS subscriber_number,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND time_text >= '0001'
        THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS transaction_ts,
    CASE WHEN regexp_full_match(amount_text, '[0-9]{1,16}(\.[0-9]{1,2})?') THEN amount_text::DECIMAL(18, 2) END AS amount,
    CASE WHEN subscriber_number IS NULL THEN 'bad_number'
        WHEN transaction_ts IS NULL THEN 'bad_time'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN strftime(transaction_ts, '%Y%m%d')::INT <> tbl_dt THEN 'wrong_day' END AS reject_reason
FROM trimmed
