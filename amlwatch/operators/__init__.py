"""DataFrame-to-DataFrame operators of the monitoring engine."""
