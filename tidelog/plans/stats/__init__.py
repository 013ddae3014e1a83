"""Per-tick site metrics: the stats table, individual time series and table maintenance."""
