"""DataFrame-to-DataFrame operators of the log job."""
