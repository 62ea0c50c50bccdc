-- Every subscriber's least reachable subscriber.
WITH RECURSIVE uses AS (
    SELECT DISTINCT msisdn_key, originating_equipment_id AS device
    FROM msc_daas
    WHERE msisdn_key IS NOT NULL AND regexp_full_match(device, '[0-9]{15}') AND device <> repeat('0', 15)
), reached(msisdn_key, other) AS (
    SELECT msisdn_key, msisdn_key FROM uses
    UNION
    SELECT reached.msisdn_key, sharer.msisdn_key
    FROM reached JOIN uses ON uses.msisdn_key = other JOIN uses AS sharer ON sharer.device = uses.device
), members AS (
    SELECT msisdn_key, min(other) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT msisdn_key) AS group_size, count(DISTINCT device) AS group_devices
    FROM members JOIN uses USING (msisdn_key) GROUP BY ALL
)
SELECT msisdn_key, group_id, group_size, group_devices FROM members JOIN sizes USING (group_id)
