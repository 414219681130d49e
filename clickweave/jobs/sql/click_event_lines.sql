SELECT seq,
  'Event[user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
  || strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') || '.'
  || CASE WHEN rtrim(lpad(CAST(ts % 1000 AS VARCHAR), 3, '0'), '0') = '' THEN '0'
          ELSE rtrim(lpad(CAST(ts % 1000 AS VARCHAR), 3, '0'), '0') END
  || ']' AS line
FROM click_events
