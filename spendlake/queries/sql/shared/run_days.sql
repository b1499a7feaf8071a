SELECT *, (make_timestamp(epoch_us(started_at)) - INTERVAL 3 HOUR)::DATE AS ref_date FROM job_runs
