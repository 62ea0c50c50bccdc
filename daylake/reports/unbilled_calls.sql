-- Calls for which no charge lies within a minute.
SELECT msisdn_key, standarized_terminating AS called_number, event_timestamp_enrich AS start_ts,
    max(duration) AS call_seconds
FROM msc_daas AS calls
WHERE record_type = 'MOC' AND call_status = 'ANSWERED' AND coalesce(partial_record, 0) <= 1
    AND msisdn_key IS NOT NULL AND standarized_terminating IS NOT NULL AND event_timestamp_enrich IS NOT NULL
    AND NOT EXISTS (
        FROM cs6_ccn_cdr AS charges
        WHERE servicetypeenrich IN ('VOICE', 'VoLTE') AND charges.msisdn_key = calls.msisdn_key
            AND otherpartymsisdn = standarized_terminating
            AND abs(epoch_us(charges.original_timestamp_enrich) - epoch_us(event_timestamp_enrich)) <= 60000000)
GROUP BY ALL
