WITH bars AS (FROM {{delivered_bars}})
SELECT delivery.run_date, row_number() OVER (PARTITION BY delivery.run_date ORDER BY rule_pos, delivery) AS alert_no,
       'ALERTA PICOS DE VALORES' AS subject,
       printf(
           '<tr><td>%s</td><td>%s</td><td>%.4f</td><td>%s</td></tr>',
           coalesce(event_date::VARCHAR, ''),
           replace(replace(replace(exchange_symbol, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
           close_price,
           status
       ) AS html
FROM {{bars_with_rules}} WHERE close_price <= min_price
