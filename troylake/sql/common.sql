-- Relations that the statements of several queries share.
dated_quotes AS (
    SELECT *, day_of(updated_at) AS event_date, instant_of(updated_at) AS event_ts FROM quotes
),
ticks AS (
    SELECT DISTINCT currency, event_ts, price, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS tick_date
    FROM dated_quotes
    WHERE event_ts IS NOT NULL AND isfinite(price) AND price > 0
),
history_lines AS (
    SELECT
        date_text, price_text, day_of(date_text) AS event_date, number_of(price_text) AS gold_price,
        'USD' AS currency, nullif(source, '') AS source, nullif(ingestion_type, '') AS ingestion_type
    FROM history_prepared AS raw (date_text, price_text)
),
live_observations AS (
    SELECT DISTINCT event_date, price AS gold_price, currency, 'gold_api' AS source, 'stream' AS ingestion_type
    FROM dated_quotes
    WHERE event_date IS NOT NULL AND price > 0
),
history_observations AS (
    SELECT DISTINCT event_date, gold_price, currency, source, ingestion_type
    FROM history_lines
    WHERE event_date IS NOT NULL AND gold_price > 0
),
exported_lines AS (
    SELECT
        delivery_id, line_no, nullif(date_text, '') AS "Date", nullif(usd, '') AS "USD", nullif(eur, '') AS "EUR",
        nullif(gbp, '') AS "GBP", nullif(jpy, '') AS "JPY", nullif(egp, '') AS "EGP", nullif(price, '') AS price
    FROM history_wide
),
delivered_prices AS (
    SELECT * FROM (
        SELECT
            delivered_at, delivery_id, line_no, upper(code) AS currency,
            day_of(date_text) AS event_date, number_of(cell) AS gold_price
        FROM history_wide UNPIVOT (cell FOR code IN (usd, eur, gbp, jpy, egp))
    )
    WHERE event_date IS NOT NULL AND gold_price > 0
),
document_objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM (SELECT *, try(decode(payload)) AS body FROM quote_messages UNION ALL BY NAME SELECT * FROM quote_files)
),
document_quotes AS (
    SELECT *, number_of(price_text) AS price, day_of(updated_at) AS event_date
    FROM (
        SELECT
            *, document IS NULL AS malformed, document ->> '$.price' AS price_text,
            document ->> '$.currency' AS currency, document ->> '$.updatedAt' AS updated_at
        FROM document_objects
    )
),
decoded_messages AS (
    SELECT * FROM document_quotes WHERE msg_offset IS NOT NULL
),
decoded_files AS (
    SELECT *, CASE
        WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
        WHEN regexp_full_match(body, '[[:space:]]*') THEN 'empty'
        WHEN malformed THEN 'malformed'
        ELSE 'ok' END AS status
    FROM document_quotes
    WHERE file_path IS NOT NULL
),
message_observations AS (
    SELECT DISTINCT event_date, price AS gold_price, currency, 'gold_api' AS source, 'stream' AS ingestion_type
    FROM decoded_messages
    WHERE event_date IS NOT NULL AND price > 0
),
csv_lines AS (
    SELECT file_id, line_no, [
        nullif(if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM (
        SELECT file_id, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS line_no
        FROM (
            SELECT file_id, [line FOR line IN regexp_split_to_array(body, '^\x{FEFF}|\r?\n') IF line <> ''] AS lines
            FROM history_files
        )
    )
),
csv_columns AS (
    SELECT file_id, unnest(cells) AS heading, CAST(generate_subscripts(cells, 1) AS INTEGER) AS column_no
    FROM csv_lines
    WHERE line_no = 0
),
usable AS (
    SELECT
        *, CAST(year(event_date) AS INTEGER) AS year, CAST(quarter(event_date) AS INTEGER) AS quarter,
        CAST(month(event_date) AS INTEGER) AS month
    FROM loaded_prices
    WHERE isfinite(gold_price) AND gold_price > 0
),
daily AS (
    SELECT
        currency, event_date, avg(gold_price) AS avg_price, min(gold_price) AS low_price,
        max(gold_price) AS high_price, count(*) AS observations,
        lag(event_date) OVER by_day AS previous_date, lag(avg(gold_price)) OVER by_day AS previous_price
    FROM usable
    GROUP BY currency, event_date
    WINDOW by_day AS (PARTITION BY currency ORDER BY event_date)
),
daily_changes AS (
    SELECT *, CASE
        WHEN abs(avg_price - previous_price) <= 1e-9 * greatest(avg_price, previous_price) THEN 0
        ELSE avg_price - previous_price END AS price_change
    FROM daily
)
