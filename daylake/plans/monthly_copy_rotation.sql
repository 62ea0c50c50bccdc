-- 20251102 replaces the version of 20251031 and 20251126 that of 20251122; three versions are left.
SELECT 'rfl_cis_cdr_' || version AS copy_name,
    msisdn, dt, transaction_date_time, channel_name, product_id, product_name, product_type,
    product_subtype, action, activation_time, expiry_time, charging_amount, charging_node, status,
    failure_reason, file_name, file_offset, loaded_date, file_mod_date, msisdn_key, date_key,
    event_timestamp_enrich, original_timestamp_enrich, msg_unique_id_enrich, base_file_name, path,
    line_number, file_id, processed_timestamp, ltz_event_timestamp_enrich, tbl_dt,
    list_count([UNPACK(COLUMNS(* EXCLUDE (raw_record, version))::VARCHAR)]) AS filled_cells
FROM cis_cdr
JOIN (VALUES (20251102), (20251126), (20251201)) AS versions(version) ON tbl_dt BETWEEN version // 100 * 100 AND version
