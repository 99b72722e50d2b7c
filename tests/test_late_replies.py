"""A bounded stream keeps new replies that arrive late and stores none twice."""

import datetime
import json

from murmur.schemas import CAPTURES
from murmur.streaming.ingest import read_capture_stream, start_reply_ingest


def test_out_of_order_replies(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / x) for x in ("in", "sink", "checkpoint"))
    for seq, (day, rpid) in enumerate([(20, 1), (1, 2), (21, 3), (21, 1), (2, 2)]):
        body = json.dumps({"code": 0, "data": {"replies": [{"rpid": rpid, "content": {"message": "text"}}]}})
        row = ("t", seq, datetime.datetime(2026, 1, day), bytearray(body.encode()))
        spark.createDataFrame([row], CAPTURES).write.mode("append").parquet(source)
        start_reply_ingest(read_capture_stream(spark, source), sink, checkpoint, watermark="2 days").awaitTermination()
    assert sorted(r["rpid"] for r in spark.read.parquet(sink).collect()) == ["1", "2", "3"]
