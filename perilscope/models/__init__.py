"""Statistical models fitted to the event log and the weather archive."""
