"""DataFrame-to-DataFrame operators of the reporting, tagging and identity jobs."""
