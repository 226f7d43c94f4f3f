WITH objects AS (
    SELECT *, row_number() OVER () AS object_no, count(*) OVER (PARTITION BY run_date) AS run_bars
    FROM (SELECT run_date, unnest(bars) AS bar FROM {{classified_responses}})
), members AS (
    SELECT run_date, run_bars, object_no, unnest(json_keys(bar)) AS bar_key, unnest(json_type(bar, '$.*')) AS kind,
           generate_subscripts(json_keys(bar), 1) AS text_pos
    FROM objects
), last_values AS (
    FROM members QUALIFY row_number() OVER (PARTITION BY object_no, bar_key ORDER BY text_pos DESC) = 1
)
SELECT run_date, bar_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_bars, count(*) / max(run_bars) AS share,
       bar_key IN ('v', 'vw', 'o', 'c', 'h', 'l', 't', 'n') AS known
FROM last_values GROUP BY ALL
