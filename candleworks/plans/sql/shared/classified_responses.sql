-- Each response with its outcome and, if that is 'ok', its bars as JSON objects.
SELECT *, len(bars) AS n_bars,
       CASE WHEN http_status = 429 THEN 'rate_limited' WHEN http_status >= 400 THEN 'http_error'
            WHEN bars IS NOT NULL THEN 'ok' ELSE 'request_error' END AS outcome
FROM (
    SELECT *, CASE WHEN http_status < 400 AND json_type(document) = 'OBJECT'
                   THEN list_filter(json_extract(document, '$.results[*]'), lambda bar: json_type(bar) = 'OBJECT')
              END AS bars
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM bar_responses)
)
