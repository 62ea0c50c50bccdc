-- Each event's opening balance against the closing balance of the one before.
WITH events AS (
    FROM cs6_sdp_cdr
    WHERE msisdn_key IS NOT NULL AND event_timestamp_enrich IS NOT NULL AND msg_unique_id_enrich IS NOT NULL
        AND ma_balancebefore_enrich IS NOT NULL AND ma_balanceafter_enrich IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msisdn_key, event_timestamp_enrich, msg_unique_id_enrich
        ORDER BY processed_timestamp DESC NULLS LAST, ma_balanceafter_enrich DESC, ma_balancebefore_enrich DESC) = 1
)
SELECT msisdn_key, event_timestamp_enrich AS event_ts, msg_unique_id_enrich,
    lag(ma_balanceafter_enrich) OVER (PARTITION BY msisdn_key ORDER BY event_timestamp_enrich, msg_unique_id_enrich)
        AS previous_balance,
    ma_balancebefore_enrich AS opening_balance,
    (opening_balance::DECIMAL(19, 2) - previous_balance)::DECIMAL(19, 2) AS difference
FROM events
QUALIFY difference <> 0
