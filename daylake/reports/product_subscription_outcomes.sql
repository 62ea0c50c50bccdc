-- Outcomes of the newest version of each request.
WITH tidied AS (
    SELECT msg_unique_id_enrich, processed_timestamp, upper(trim(status, ' ')) AS status, product_id,
        upper(trim(channel_name, ' ')) AS channel, failure_reason
    FROM cis_cdr WHERE msg_unique_id_enrich IS NOT NULL
), requests AS (
    FROM tidied
    QUALIFY row_number() OVER (PARTITION BY msg_unique_id_enrich ORDER BY processed_timestamp DESC NULLS LAST,
        status DESC NULLS LAST, product_id DESC NULLS LAST, channel DESC NULLS LAST, failure_reason DESC NULLS LAST) = 1
)
SELECT product_id, channel, count(*) AS requests, count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILURE') AS failed, succeeded / nullif(succeeded + failed, 0) AS success_rate, (
        SELECT failure_reason FROM requests AS peers
        WHERE peers.product_id IS NOT DISTINCT FROM requests.product_id
            AND peers.channel IS NOT DISTINCT FROM requests.channel
            AND peers.status = 'FAILURE' AND peers.failure_reason IS NOT NULL
        GROUP BY failure_reason ORDER BY count(*) DESC, failure_reason LIMIT 1
    ) AS top_failure_reason
FROM requests
GROUP BY product_id, channel
