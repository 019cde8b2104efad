"""Job entry points: batch jobs, text-dump jobs and streaming jobs."""
