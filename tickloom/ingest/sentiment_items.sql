-- Every item of every successful answer. A time or value that is no integer becomes null.
WITH listed AS (
    SELECT DISTINCT *, json_extract(if(json_valid(payload), payload, NULL), '$.data[*]') AS items
    FROM sentiment_fetches
    WHERE http_status = 200
)
SELECT fetch_id, fetch_kind, run_date, fetched_at, place,
       epoch_ms(1000 * try_cast(regexp_extract(item ->> 'timestamp', '^-?\d+$') AS BIGINT))::DATE
           AS item_date,
       try_cast(regexp_extract(item ->> 'value', '^-?\d+$') AS INTEGER) AS fng_value,
       item ->> 'value_classification' AS fng_label
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM listed)
