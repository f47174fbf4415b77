SELECT num_week FROM ${peak_week_total}
