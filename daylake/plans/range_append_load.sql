-- Each row once per range that covers its day.
SELECT msisdn, dt, transaction_date_time, channel_name, product_id, product_name, product_type,
    product_subtype, action, activation_time, expiry_time, charging_amount, charging_node, status,
    failure_reason, file_name, file_offset, loaded_date, file_mod_date, msisdn_key, date_key,
    event_timestamp_enrich, original_timestamp_enrich, msg_unique_id_enrich, base_file_name, path,
    line_number, file_id, processed_timestamp, ltz_event_timestamp_enrich, tbl_dt,
    list_count([UNPACK(COLUMNS(* EXCLUDE (raw_record, first_day, last_day))::VARCHAR)]) AS filled_cells
FROM cis_cdr
JOIN (VALUES (20251101, 20251106), (20251107, 20251108), (20251108, 20251202)) AS ranges(first_day, last_day)
    ON tbl_dt BETWEEN first_day AND last_day
