-- The daily bars of all good responses. `delivery` orders them from oldest to newest.
WITH raw_bars AS (
    SELECT run_ts, ticker, delivery, x[1] AS v, x[2] AS vw, x[3] AS o, x[4] AS c, x[5] AS h, x[6] AS l, x[7] AS t,
           x[8] AS n
    FROM (
        SELECT *, struct_pack(run_date, response_id, bar_pos) AS delivery,
               list_transform(
                   json_extract(bar, ['v', 'vw', 'o', 'c', 'h', 'l', 't', 'n']),
                   lambda item: try_cast(item::VARCHAR AS DOUBLE)
               ) AS x
        FROM (
            SELECT run_ts, ticker, run_date, response_id, unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_pos
            FROM {{classified_responses}}
        )
    )
)
SELECT aud_ins_dttm, exchange_symbol, moment::DATE AS event_date, * EXCLUDE (aud_ins_dttm, exchange_symbol, moment)
FROM {{typed_bars}}
