"""The named reports, backfills and streaming jobs, each a function of the session and a root folder."""
