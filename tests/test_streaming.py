import datetime as dt
import json
import os

import pyarrow.parquet as pq

from gustline.operators.decode import decode_observations
from gustline.sources.tables import stream_topic

from .records import topic

# Late-data case: one city, one file per micro-batch, one-day windows, 10 s watermark.
BATCHES = [
    [(dt.datetime(2024, 1, 1, 10, 0, 0), 1.0), (dt.datetime(2024, 1, 2, 0, 0, 5), 2.0)],
    [(dt.datetime(2024, 1, 1, 23, 59, 58), 3.0), (dt.datetime(2024, 1, 2, 0, 0, 20), 4.0)],
    [(dt.datetime(2024, 1, 2, 1, 0, 0), 6.0)],
    [(dt.datetime(2024, 1, 1, 12, 0, 0), 100.0)],
]


def _write_batches(spark, folder):
    offset = 0
    for batch in BATCHES:
        values = [json.dumps({"temperature_c": v, "location": {"city": "C"}}) for _, v in batch]
        records = topic(spark, values, keys=["c"] * len(batch), start_offset=offset, times=[t for t, _ in batch])
        records.coalesce(1).write.mode("append").parquet(folder)
        offset += len(batch)


def test_stateless_query_keeps_late_rows(spark, tmp_path):
    folder = str(tmp_path / "topic")
    _write_batches(spark, folder)
    stream = decode_observations(stream_topic(spark, folder, max_files_per_trigger=1).withWatermark("timestamp", "10 seconds"), dedupe=False)
    q = stream.select("temperature_c").writeStream.format("parquet").option("path", str(tmp_path / "rows")).option(
        "checkpointLocation", str(tmp_path / "ck2")
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "rows")).collect()) == [1.0, 2.0, 3.0, 4.0, 6.0, 100.0]
