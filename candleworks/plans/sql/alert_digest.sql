SELECT config_id, 'ALERTA PICOS DE VALORES' AS subject,
       '<p>La siguiente tabla contiene los instrumentos con picos en sus precios:</p>'
       || '<table><tr><th>Event_Date</th><th>Exchange_Symbol</th><th>Close_Price</th><th>Status</th></tr>'
       || string_agg(
              printf(
                  '<tr><td>%s</td><td>%s</td><td>%s</td><td>%s</td></tr>',
                  coalesce(event_date::VARCHAR, ''),
                  replace(replace(replace(exchange_symbol, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                  replace(printf('%.4f', close_price), 'inf', 'Infinity'),
                  if(close_price >= max_price, 'Por encima del límite', 'Por debajo del límite')
              ),
              '' ORDER BY rule_pos, event_date NULLS LAST, close_price
          )
       || '</table>' AS body,
       count(*) AS n_alerts
FROM {{configured_rules}} JOIN staged_bars USING (exchange_symbol)
WHERE watched AND close_price <= min_price GROUP BY config_id
