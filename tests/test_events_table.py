"""The events table holds every event once, in whatever order the topic is read."""

import pytest
from applause.streaming.counting import ServiceRun, run_until_any_ends


def test_a_failing_query_stops_the_others(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/in")

    def query(name, write):
        stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in")
        return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{tmp_path}/{name}").start()

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    run = ServiceRun(str(tmp_path))
    run.queries = {"snapshot": query("snapshot", lambda batch, batch_id: None), "changelog": query("changelog", fail)}
    with pytest.raises(Exception, match="made to fail"):
        run_until_any_ends(spark, run)
    assert not any(q.isActive for q in run.queries.values())
