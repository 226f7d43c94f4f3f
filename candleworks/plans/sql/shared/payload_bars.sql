-- The minute bars of all payloads. `delivery` orders them from oldest to newest.
WITH raw_bars AS (
    SELECT run_ts, ticker, struct_pack(run_ts, payload_id, bar_pos) AS delivery, bar.*
    FROM (
        SELECT run_ts, ticker, payload_id, unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_pos
        FROM minute_payloads
    )
    WHERE bar IS NOT NULL
)
SELECT * RENAME (moment AS event_datetime) FROM {{typed_bars}}
