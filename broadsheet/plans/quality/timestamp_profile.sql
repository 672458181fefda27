SELECT record_id, len(times)::INT AS n_times, times[1] AS first_time, times[-1] AS last_time
FROM prepare_histories
