-- The four parallel lists side by side; the shorter ones are padded with nulls.
WITH lists AS (
    SELECT tbl_dt, msisdn_key, original_timestamp_enrich, servicetypeenrich,
        string_split(nullif(da_enrich_ids, ''), '|') AS ids,
        string_split(nullif(da_enrich_before, ''), '|') AS befores,
        string_split(nullif(da_enrich_change, ''), '|') AS changes,
        string_split(nullif(da_enrich_after, ''), '|') AS afters
    FROM cs6_ccn_cdr
), places AS (
    SELECT *, unnest(range(1, greatest(len(ids), len(befores), len(changes), len(afters), 0) + 1)) AS place FROM lists
), elements AS (
    SELECT *, trim(befores[place], ' ') AS b, trim(changes[place], ' ') AS c, trim(afters[place], ' ') AS a FROM places
)
SELECT tbl_dt, msisdn_key, original_timestamp_enrich, servicetypeenrich, place::INT AS position,
    nullif(trim(ids[place], ' '), '') AS account_id,
    CASE WHEN regexp_full_match(b, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN b::DECIMAL(18, 2) END AS balance_before,
    CASE WHEN regexp_full_match(c, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN c::DECIMAL(18, 2) END AS amount_used,
    CASE WHEN regexp_full_match(a, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN a::DECIMAL(18, 2) END AS balance_after
FROM elements
