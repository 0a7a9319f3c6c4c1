"""Statistical models fitted to the feeds, as opposed to direct aggregations."""
