-- Per minute of created: messages more than 10 s behind the newest earlier message, and the worst lag.
WITH {{decoded_messages}}, timed AS (
  SELECT seq, created,
         max(epoch_us(created)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM decoded WHERE created IS NOT NULL
)
SELECT date_trunc('minute', created) AS minute, count(*) AS late_messages, max(high - epoch_us(created)) AS max_behind_micros
FROM timed WHERE high - epoch_us(created) > 10000000 GROUP BY 1
