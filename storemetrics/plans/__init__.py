"""The metrics, the dashboard pages and the jobs that run them."""
