-- Calls from the newest version of each of their pieces.
WITH pieces AS (
    SELECT *, if(partial_record >= 1, partial_record, 1) AS piece
    FROM msc_daas
    WHERE record_type = 'MOC' AND msc_address IS NOT NULL AND call_reference_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msc_address, call_reference_number, piece ORDER BY
        processed_timestamp DESC NULLS LAST, duration DESC NULLS LAST, event_timestamp_enrich DESC NULLS LAST) = 1
)
SELECT msc_address, call_reference_number, min(event_timestamp_enrich) AS start_ts,
    sum(greatest(duration, 0))::BIGINT AS total_seconds, count(*)::INT AS pieces,
    (max(piece) - count(*))::INT AS missing_pieces
FROM pieces
GROUP BY ALL
