WITH listed AS (
    SELECT DISTINCT fetch_id,
           json_extract(if(json_valid(payload), payload, NULL), '$.market_caps[*]') AS entries
    FROM cap_fetches
    WHERE http_status = 200
)
SELECT fetch_id, place, epoch_ms(try_cast(entry ->> 0 AS BIGINT))::DATE AS entry_date,
       trunc(try_cast(entry ->> 1 AS DECIMAL(38, 12)))::BIGINT AS market_cap_usd
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM listed)
