"""The chunk topic as a sink: records with key, value and chunk headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.operators.messages import pack_records


def message_sink(chunks: DataFrame, fmt: str = "kafka", path: str | None = None,
                 options: dict[str, str] | None = None) -> None:
    """Publishes chunk rows (snapshot_key, chunk_id, chunk_count, value) as topic records.

    The write is a batch job: it returns once every task has flushed its
    producer, so the records are on the topic when this returns.
    """
    records = pack_records(chunks)
    writer = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
