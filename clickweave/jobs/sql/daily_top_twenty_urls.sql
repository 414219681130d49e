WITH c AS (
  SELECT CAST(epoch_ms(ts) AS DATE) AS day, url, count(*) AS est FROM click_events WHERE url IS NOT NULL GROUP BY 1, 2
)
SELECT day, url, est FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY est DESC, url) AS r FROM c
) WHERE r <= 20
