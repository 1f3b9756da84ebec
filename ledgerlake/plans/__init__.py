"""Multi-step jobs: storage layout, hourly runs, backfills and the serving catalog."""
