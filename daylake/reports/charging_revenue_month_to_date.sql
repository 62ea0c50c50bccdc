-- Daily revenue and refunds per service, with their running difference within the month.
WITH daily AS (
    SELECT tbl_dt, coalesce(upper(servicetypeenrich), 'UNKNOWN') AS service, count(*) AS events,
        sum(greatest(totalcharge_money, 0))::DECIMAL(28, 2) AS revenue,
        sum(greatest(-totalcharge_money, 0))::DECIMAL(28, 2) AS refunds,
        count(DISTINCT msisdn_key) FILTER (totalcharge_money > 0) AS paying_subscribers
    FROM cs6_ccn_cdr GROUP BY ALL
)
SELECT *, (sum(revenue - refunds) OVER (PARTITION BY service, tbl_dt // 100 ORDER BY tbl_dt))::DECIMAL(28, 2)
    AS net_month_to_date
FROM daily
