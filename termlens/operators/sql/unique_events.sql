SELECT DISTINCT *, week(occurred_at)::INT AS num_week FROM portal_events
