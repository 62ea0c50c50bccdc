-- Traffic at four levels of detail.
WITH labelled AS (
    SELECT *, coalesce(nullif(upper(trim(network_type_enrich, ' ')), ''), 'UNKNOWN') AS network,
        coalesce(nullif(upper(trim(data_type_enrich, ' ')), ''), 'UNKNOWN') AS data_type
    FROM dpi_cdr
)
SELECT (3 - grouping(tbl_dt) - grouping(network) - grouping(data_type))::INT AS level, tbl_dt, network, data_type,
    count(*) AS records, count(DISTINCT msisdn_key) AS subscribers,
    sum(greatest(trafficdown, 0))::BIGINT AS bytes_down, sum(greatest(trafficup, 0))::BIGINT AS bytes_up
FROM labelled
GROUP BY ROLLUP (tbl_dt, network, data_type)
HAVING count(*) > 0
