-- One aggregate per feed, joined by subscriber and day.
WITH calls AS (
    SELECT msisdn_key, tbl_dt, sum(greatest(duration, 0)) FILTER (record_type = 'MOC') AS seconds
    FROM msc_daas GROUP BY ALL
), traffic AS (
    SELECT msisdn_key, tbl_dt, sum(greatest(trafficdown, 0) + greatest(trafficup, 0)) AS bytes FROM dpi_cdr GROUP BY ALL
), charges AS (
    SELECT msisdn_key, tbl_dt, sum(totalcharge_money) AS charged FROM cs6_ccn_cdr GROUP BY ALL
), refills AS (
    SELECT msisdn_key, tbl_dt, sum(ma_change_enrich) FILTER (adjustment_type_enrich = 'REFILL') AS refilled
    FROM cs6_sdp_cdr GROUP BY ALL
), products AS (
    SELECT msisdn_key, tbl_dt, count(*) AS events FROM cis_cdr GROUP BY ALL
)
SELECT msisdn_key, tbl_dt, coalesce(seconds, 0)::BIGINT AS call_seconds, coalesce(bytes, 0)::BIGINT AS data_bytes,
    coalesce(charged, 0)::DECIMAL(28, 2) AS charged_amount, coalesce(refilled, 0)::DECIMAL(28, 2) AS refill_amount,
    coalesce(events, 0) AS product_events
FROM calls
FULL JOIN traffic USING (msisdn_key, tbl_dt)
FULL JOIN charges USING (msisdn_key, tbl_dt)
FULL JOIN refills USING (msisdn_key, tbl_dt)
FULL JOIN products USING (msisdn_key, tbl_dt)
WHERE msisdn_key IS NOT NULL
