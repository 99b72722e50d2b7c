"""Saved response files read back exactly, misnamed files rejected, and
capture jobs whose plans branch reading only the decoded page table."""

import io
import os

import pytest

from conftest import data_dir
from helpers import rows_of
from murmur.plans import captures
from murmur.schemas import SCORED_ARCHIVE
from murmur.sources import csv
from murmur.sources.files import load_capture_files

# Made-up response bodies for the test: a stray invalid byte, padding
# around the JSON, a body that is not JSON at all, an empty body and a page
# number beyond 32 bits.
BODIES = {
    ("BV1aaaaaaaaa", 1): b'{"code":0,"data":{"replies":[{"rpid":1,"content":{"message":"x\xffy"}}]}}',
    ("BV1aaaaaaaaa", 12): b'\r\n  {"code":0}  \t',
    ("BV1bbbbbbbbb", 3): b"not json",
    ("BV1bbbbbbbbb", 4): b"",
    ("BV1bbbbbbbbb", 40000000000): b" ",
}


def _write(root, bodies):
    for (thread_id, page_seq), body in bodies.items():
        folder = os.path.join(root, thread_id)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{page_seq}.json"), "wb") as f:
            f.write(body)


def test_files_read_back_exactly(spark, tmp_path):
    _write(str(tmp_path), BODIES)
    df = load_capture_files(spark, str(tmp_path))
    assert df.columns == ["thread_id", "page_seq", "body"]
    assert rows_of(df) == rows_of(spark.createDataFrame(
        [(t, s, bytearray(b)) for (t, s), b in BODIES.items()], "thread_id string, page_seq long, body binary"))


def test_file_names_stay_in_tasks(spark, tmp_path):
    _write(str(tmp_path), {("t", i): b"{}" for i in range(300)} | {("u", 1): b"{}"})
    rows = load_capture_files(spark, f"file://{tmp_path}")
    assert rows.inputFiles() and not any(f.endswith(".json") for f in rows.inputFiles())
    assert rows.count() == 301


def test_misnamed_file_is_an_error(spark, tmp_path):
    _write(str(tmp_path), BODIES)
    with open(os.path.join(tmp_path, "BV1aaaaaaaaa", "page-2.json"), "wb") as f:
        f.write(b"{}")
    with pytest.raises(Exception, match="misnamed capture file"):
        load_capture_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("size", [64, 300, 1 << 20])
def test_a_file_is_read_in_ranges(spark, tmp_path, monkeypatch, size):
    # Texts made up for the test: record ends, quotes and commas within fields.
    texts = ["", None, "a", '"', '""\r\n"', "x\r\ny,\r", "\n", "\r\n\r\n", " é,\t", "好\r\n" * 40, "null"]
    rows = [("t", text, texts[-1 - i], None, "", text) for i, text in enumerate(texts)]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    lines = ["﻿" + ",".join(f'"{c}"' for c in SCORED_ARCHIVE.names), *(",".join(map(quoted, row)) for row in rows)]
    (tmp_path / "archive.csv").write_bytes("".join(line + "\r\n" for line in lines).encode())
    monkeypatch.setattr(csv, "RANGE_BYTES", size)
    got = csv.read_archive_csv(spark, str(tmp_path / "archive.csv"))
    assert rows_of(got) == rows_of(spark.createDataFrame(rows, SCORED_ARCHIVE))
    assert (got.rdd.getNumPartitions() > 1) == (size < 1 << 20)


def test_ranges_hold_every_record_once():
    # Made-up records: whatever the borders, each one after the header comes once.
    records = [b'h,"\r\n"', b"a", b'"\r\n""",b\r', b'"",', b'"\r\n\r\n"', b"z"]
    data = b"\r\n".join(records)
    for size in range(1, len(data) + 1):
        found = [r for at in range(0, len(data), size) for r in csv.range_records(
            io.BytesIO(data), at, min(at + size, len(data)), data[:at].count(b'"') % 2 == 1, b"\r\n")]
        assert found == records[1:]


@pytest.mark.parametrize("job", [captures.capture_stall, captures.crawl_progress, captures.capture_yield])
def test_branching_jobs_read_decoded_pages_only(spark, job):
    # The bodies are parsed once while the page table is written; the job's
    # own plan reads that table and never the bodies.
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "FileScan parquet" in plan
