"""Landing-file ingest as a stream, and the volume forecast."""

import os

import numpy as np
import pyarrow.parquet as pq

from applause.plans import forecast, landing
from applause.plans.common import events
from applause.session import fresh_dir
from applause.sources.landing import landing_files


def test_landing_stream_matches_batch(spark, data_root):
    base = f"{data_root}/sf0.01"
    root = fresh_dir(spark, "landing-test")
    folder = os.path.join(root, "in")
    os.makedirs(folder)
    for r in pq.read_table(f"{base}/reaction_files.parquet").to_pylist():
        name = r["file_path"].replace("/", "_")
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(r["content"])
    q = landing.start_landing_counts(landing_files(spark, folder), os.path.join(root, "out"), available_now=True)
    q.awaitTermination()
    streamed = spark.read.parquet(os.path.join(root, "out", "counts"))
    batch = landing.event_file_ingest(spark, base)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_forecast_beats_plain_averages(spark, data_root):
    """Forecasts from many points of the match are closer than the recent mean and the median so far."""
    volume = forecast.minute_volume(events(spark, f"{data_root}/sf0.01", "append_ts")).toPandas()
    series = volume.set_index("minute_start")["n_events"].asfreq("min", fill_value=0)
    errors = np.zeros(3)
    for now in range(100, len(series) - 10, 23):
        so_far, later = series.iloc[:now], series.iloc[now : now + 10].to_numpy()
        frame = spark.createDataFrame(so_far.rename("n_events").reset_index())
        got = [r.forecast_events for r in forecast.rhythm_forecast(frame).orderBy("horizon").collect()]
        errors += [np.abs(later - guess).sum() for guess in (np.array(got, float), so_far[-30:].mean(), so_far.median())]
    assert errors[0] < errors[1] and errors[0] < errors[2], errors
