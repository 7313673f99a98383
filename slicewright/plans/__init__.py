"""End-to-end jobs: load outcomes, batch runs, restarts, backfills and replays."""
