"""Ready-to-run jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds the feed and layer tables as `<name>.parquet` (feed_payloads,
feed_chunks, snapshot_files, bronze_positions, silver_positions,
gold_positions, file_registry, process_log).  Jobs that write keep their
state below the session's checkpoint folder.
"""

from datetime import datetime, timezone

# The run time used by jobs that stamp rows, fixed so reruns are reproducible.
RUN_AT = datetime(2025, 3, 20, 12, 0, 0, tzinfo=timezone.utc)
