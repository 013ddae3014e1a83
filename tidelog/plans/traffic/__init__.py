"""Dashboard and alerting jobs for traffic volume, latency and errors."""
