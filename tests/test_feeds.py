"""Tests for CSV feed loading against Python's csv module. All records are synthetic."""

import csv
import os
import random
from collections import Counter

import pytest

from pricewright.functions.csv_fields import NULL_MARKERS
from pricewright.operators.frames import create_local_dataframe
from pricewright.plans.loading import load_feeds
from pricewright.sources.feeds import audit_files, stream_records
from pricewright.sources.tables import LISTING_HEADERS
from pricewright.sources.versioned import read_output
from pricewright.streaming.feeds import FeedLoader
from tests.compare import assert_same_rows
from tests.made_up import HEADER, make_edge_case_feeds, write_feed


def expected_rows(feeds):
    """Yield the loadable records of all files, ordered by file name and line number."""
    for name, (header_line, *lines) in sorted(feeds.items()):
        (header,) = csv.reader([header_line.removeprefix("\ufeff")])
        if set(LISTING_HEADERS.values()) <= set(header):
            for fields in csv.reader(line for line in lines if line.strip(" \t")):
                if len(fields) <= len(header):
                    padded = fields + [""] * len(header)
                    selected = (
                        padded[header.index(column)]
                        for column in LISTING_HEADERS.values()
                    )
                    yield name, *(
                        None if field in NULL_MARKERS else field for field in selected
                    )


def write_feed_files(folder, feeds, line_ending="\n"):
    for name, lines in feeds.items():
        write_feed(folder / name, lines, line_ending)
    return folder


def loaded_rows(raw):
    return [tuple(row)[1:] for row in raw.read().orderBy("row_id").collect()]


def test_edge_case_feeds_load_using_per_file_headers(spark, tmp_path, either_plan):
    feeds = make_edge_case_feeds()
    raw = load_feeds(
        spark, write_feed_files(tmp_path / "in coming", feeds), tmp_path / "out"
    )
    assert loaded_rows(raw) == list(expected_rows(feeds))
    assert raw.read().select("row_id").distinct().count() == raw.read().count()

    quarantined = read_output(spark, tmp_path / "out/feed_quarantine").collect()
    reasons = [
        (row.file_name, row.line_no, row.reason.split(":")[0]) for row in quarantined
    ]
    assert sorted(reasons) == [
        ("blank header.csv.gz", 0, "missing_columns"),
        ("lacking.csv.gz", 0, "missing_columns"),
        ("plain.csv.gz", 9, "too_many_fields"),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_random_records_round_trip(spark, tmp_path, ending):
    rng = random.Random(8)

    def make_field():
        text = "".join(rng.choices('ab \t",\n\r\\é#', k=rng.choice([0, 1, 2, 40])))
        must_quote = text.startswith('"') or any(char in text for char in ",\n\r")
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    records = [
        ",".join(make_field() for _ in range(rng.choice([2, 9, 10, 11])))
        for _ in range(12_000)
    ]
    feeds = {
        "2024/feed.csv.gz": [HEADER, *records],
        "2025/feed.csv.gz": [HEADER, *records[:9]],
    }
    raw = load_feeds(
        spark, write_feed_files(tmp_path / "in", feeds, ending), tmp_path / "out"
    )
    assert loaded_rows(raw) == list(expected_rows(feeds))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_batch_stream_and_audit_agree_on_every_file(spark, tmp_path, ending):
    feeds = make_edge_case_feeds()
    folder = write_feed_files(tmp_path / "in", feeds, ending)
    job = FeedLoader(spark, tmp_path / "streamed")
    job.catch_up(stream_records(spark, folder))
    expected = list(expected_rows(feeds))
    assert loaded_rows(load_feeds(spark, folder, tmp_path / "loaded")) == expected
    assert loaded_rows(job.raw) == expected

    lines = [
        (name, *line)
        for name, file_lines in feeds.items()
        for line in enumerate(file_lines)
    ]
    df = create_local_dataframe(
        spark, lines, "file_name STRING, line_no INT, line_text STRING"
    )
    audit_counts = Counter(
        dict(audit_files(df).select("file_name", "loaded_rows").collect())
    )
    assert audit_counts == Counter(row[0] for row in expected)


def test_records_of_any_field_count_are_loaded_or_quarantined(spark, tmp_path):
    records = ["," * n_commas for n_commas in range(1, 1100)]
    raw = load_feeds(
        spark, write_feed_files(tmp_path / "in", {"a.gz": [HEADER, *records]}), tmp_path
    )
    quarantined_df = read_output(spark, tmp_path / "feed_quarantine")
    assert (raw.read().count(), quarantined_df.count()) == (9, len(records) - 9)


def test_loads_uncompressed_file_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/feed.csv").write_text(f"{HEADER}\n5,4", encoding="utf-8-sig")
    assert loaded_rows(load_feeds(spark, tmp_path / "in", tmp_path / "out")) == [
        ("feed.csv", "5", "4", *[None] * 8)
    ]


def test_unchanged_feeds_are_not_reloaded(spark, tmp_path):
    folder = write_feed_files(tmp_path / "in", {"a.csv.gz": [HEADER, "5,4"]})
    for _ in range(2):
        assert load_feeds(spark, folder, tmp_path / "out").numbers() == [0]
    write_feed_files(folder, {"b.csv.gz": [HEADER, "7,6"]})
    assert load_feeds(spark, folder, tmp_path / "out").read().count() == 2


def test_loads_late_arriving_file_with_old_modification_time(spark, tmp_path):
    folder = tmp_path / "in"
    job = FeedLoader(spark, tmp_path / "out")
    write_feed_files(folder, {"fresh.csv.gz": [HEADER, "5,4"]})
    job.catch_up(stream_records(spark, folder))
    write_feed_files(folder, {"old.csv.gz": [HEADER, "7,6"]})
    os.utime(folder / "old.csv.gz", (10**9, 10**9))
    job.catch_up(stream_records(spark, folder))
    assert job.raw.read().count() == 2


def test_stream_matches_batch_after_failed_commit(spark, tmp_path, failing_commit):
    feeds = list(make_edge_case_feeds().items())
    folder = tmp_path / "in"
    output = tmp_path / "streamed"

    def run_stream():
        FeedLoader(spark, output).catch_up(stream_records(spark, folder))

    write_feed_files(folder, dict(feeds[1:]))
    run_stream()
    write_feed_files(folder, dict(feeds[:1]))
    with failing_commit("raw"):
        run_stream()
    run_stream()

    streamed_df = read_output(spark, output / "raw")
    batch_df = load_feeds(spark, folder, tmp_path / "loaded").read()
    assert_same_rows(streamed_df.drop("row_id"), batch_df.drop("row_id"))
    assert streamed_df.select("row_id").distinct().count() == batch_df.count()
    assert_same_rows(
        *(
            read_output(spark, tmp_path / f"{run}/feed_quarantine")
            for run in ("streamed", "loaded")
        )
    )
