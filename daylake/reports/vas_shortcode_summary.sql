-- Value-added-service charges per day, subscriber, short code, tariff and product.
SELECT strptime(tbl_dt::VARCHAR, '%Y%m%d')::DATE AS date_dt, isodow(date_dt)::INT AS dow, tbl_dt // 100 AS month,
    'VAS' AS call_type, vas_category_enrich AS product_type, otherpartymsisdn, serviceclassid,
    otherpartymsisdn AS shortcode, vas_productname AS vasshortcode_nm, vas_originating_services AS service_provider,
    vas_category_enrich AS vas_category, count(*) AS event_count,
    coalesce(sum(totalcharge_money), 0)::DECIMAL(28, 2) AS event_amount,
    if(length(otherpartymsisdn) > 5, event_amount, 0)::DECIMAL(28, 2) AS long_short_code_amt,
    (event_amount - long_short_code_amt)::DECIMAL(28, 2) AS normal_short_code_amt,
    current_date AS created_date, msisdn_key, tbl_dt
FROM cs6_ccn_cdr
WHERE servicetypeenrich = 'VAS'
GROUP BY tbl_dt, msisdn_key, otherpartymsisdn, serviceclassid, vas_productname, vas_originating_services,
    vas_category_enrich
