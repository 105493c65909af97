"""Independent DuckDB reference queries used to test the price jobs."""

PRICE_HISTORY = """
WITH bodies AS MATERIALIZED (FROM price_payloads WHERE json_valid(body)),
entries AS (
    SELECT payload_id, body ->> '$.dataset.dataset_code' AS ticker,
           unnest(json_extract(body, '$.dataset.data[*]')) AS entry,
           generate_subscripts(json_extract(body, '$.dataset.data[*]'), 1) AS place
    FROM bodies WHERE json_type(body, '$.dataset.dataset_code') = 'VARCHAR'
),
cells AS (
    SELECT *, entry ->> '$[0]' AS day, try_strptime(day, '%Y-%m-%d')::DATE AS trade_date,
           [if(json_type(c) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), c::DOUBLE, NULL)
            FOR c IN json_extract(entry, '$[*]')] AS n
    FROM entries
)
SELECT ticker, trade_date, n[2] AS open, n[3] AS high, n[4] AS low, n[5] AS close, n[7] AS volume, payload_id
FROM cells WHERE strftime(trade_date, '%Y-%m-%d') = day
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY payload_id DESC, place DESC) = 1
"""

YEARLY_STATS = f"""
WITH prices AS (SELECT *, year(trade_date) AS trade_year FROM ({PRICE_HISTORY})),
moves AS (
    SELECT ticker, trade_year, b.trade_date, b.close - arg_max(a.close, a.trade_date) AS step,
           max(b.close - a.close) AS rise
    FROM prices a JOIN prices b USING (ticker, trade_year)
    WHERE a.trade_date < b.trade_date AND a.close IS NOT NULL
    GROUP BY ticker, trade_year, b.trade_date, b.close
)
SELECT ticker, trade_year, count(*) AS days, max(open) AS highest_open, min(open) AS lowest_open,
       max(high - low) AS largest_range, max(step) AS largest_step, max(rise) AS largest_rise,
       max(close) - min(close) AS close_spread, avg(volume) AS mean_volume, median(volume) AS median_volume
FROM prices LEFT JOIN moves USING (ticker, trade_year, trade_date) GROUP BY ticker, trade_year
"""

DAILY_BARS = """
SELECT *, close - lag(close) OVER (PARTITION BY event_type ORDER BY day) AS close_change
FROM (
    SELECT event_type, ts::DATE AS day, first(value ORDER BY ts, event_id, value) AS open, max(value) AS high,
           min(value) AS low, last(value ORDER BY ts, event_id, value) AS close, count(*) AS volume
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL
)
"""
