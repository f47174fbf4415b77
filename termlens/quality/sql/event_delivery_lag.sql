SELECT week(occurred_at)::INT AS num_week,
       count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS repeated_deliveries,
       count(DISTINCT event_id) FILTER (received_at < occurred_at) AS clock_ahead,
       count(DISTINCT event_id) FILTER (received_at > occurred_at + INTERVAL 1 HOUR)
           AS over_an_hour,
       count(DISTINCT event_id)
           FILTER (received_at >= date_trunc('week', occurred_at) + INTERVAL 10 DAY)
           AS after_closing,
       max(epoch_us(received_at) - epoch_us(occurred_at)) / 1e6 AS longest_lag_seconds
FROM portal_events
WHERE occurred_at IS NOT NULL
GROUP BY ALL
