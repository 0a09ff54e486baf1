"""fleetlake: incremental ingestion, refinement and analytics of bus-fleet position snapshots on Spark."""

__version__ = "0.1.0"
