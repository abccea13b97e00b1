-- Statuses numbered from 0 by seq within their epoch-aligned 10-second arrival batch.
SELECT seq, make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS batch_start,
       row_number() OVER (PARTITION BY epoch_us(received_at) // 10000000 ORDER BY seq) - 1 AS row_index
FROM raw_statuses
