WITH requests AS $line_requests
SELECT * FROM $request_time_counts
