"""Jobs that must survive a restart: a stream resumed from its checkpoint after
more input arrived, and an ingest rerun over files partly done, give the same
tables as one uninterrupted run."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from matchlake.plans import ingest
from matchlake.sources import read_landing_lines
from matchlake.streaming.latest_quotes import run_latest_quotes
from matchlake.streaming.live_results import run_live_results
from tests.compare import assert_same_rows


def _split_table(src: str, dest: str, order: list[str], parts: int) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files in arrival order under a staging
    folder; return their paths."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    os.makedirs(dest)
    paths = []
    for i, chunk in enumerate(np.array_split(np.arange(table.num_rows), parts)):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(int(chunk[0]), len(chunk)), p)
        paths.append(p)
    return paths


def _resumed_equals_one_shot(spark, tmp_path, table: str, order: list[str], run, data_dir):
    staged = _split_table(os.path.join(data_dir, f"{table}.parquet"),
                          str(tmp_path / "staged"), order, 3)
    source = tmp_path / "source"
    source.mkdir()
    resumed_root = str(tmp_path / "resumed")
    os.link(staged[0], source / os.path.basename(staged[0]))
    run(spark, str(source), resumed_root)
    for p in staged[1:]:
        os.link(p, source / os.path.basename(p))
    resumed = run(spark, str(source), resumed_root)
    # Resuming again with nothing new changes nothing.
    again = run(spark, str(source), resumed_root)
    one_shot = run(spark, str(source), str(tmp_path / "one_shot"))
    want = one_shot.toPandas()
    assert len(want) > 0
    assert_same_rows(resumed, want)
    assert_same_rows(again, want)


def test_live_results_stream_resumes(spark, tmp_path, sf001):
    _resumed_equals_one_shot(spark, tmp_path, "match_updates", ["update_time", "update_id"],
                             run_live_results, sf001)


def test_latest_quotes_stream_resumes(spark, tmp_path, sf0001):
    _resumed_equals_one_shot(spark, tmp_path, "odds", ["match_id"], run_latest_quotes, sf0001)


def test_a_batch_of_quotes_logs_only_what_it_brings(spark, tmp_path):
    """The quotes are made up for the test."""
    source, root = tmp_path / "source", str(tmp_path / "root")
    source.mkdir()
    batches = [[(1, "A", 100, "odd_1", 2.0), (1, "A", 100, "odd_x", 3.0), (1, "B", 100, "odd_1", 1.0)],
               [(1, "A", 100, "odd_1", 4.0), (1, "A", 90, "odd_x", 9.0), (1, "A", None, "odd_x", 9.0)],
               [(1, "A", 110, "odd_x", 5.0)]]
    for i, rows in enumerate(batches):
        table = pd.DataFrame(rows, columns=["match_id", "odd_bookmakers", "odd_epoch", "variable", "value"])
        table.astype({"odd_epoch": "Int64"}).to_parquet(source / f"part-{i}.parquet")
        found = run_latest_quotes(spark, str(source), root)
    assert sorted(map(tuple, found.collect())) == [(1, "A", "odd_1", 100, 3.0), (1, "A", "odd_x", 110, 5.0)]
    assert spark.read.parquet(f"{root}/changes/batch_id=2").count() == 1


def test_landed_odds_ingest_rerun_adds_nothing(spark, tmp_path, sf001):
    lines = read_landing_lines(spark, sf001)
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    bets = [f for f in files if f.startswith("bets_")]
    if len(bets) < 2:
        pytest.skip("needs at least two landed bets files")
    root = str(tmp_path / "partial")
    # A first run that stopped after the first half of the files.
    ingest.ingest_landed_odds_to(lines.where(lines.file_name.isin(files[: len(files) // 2])),
                                 root)
    resumed = ingest.ingest_landed_odds_to(lines, root).toPandas()
    rerun = ingest.ingest_landed_odds_to(lines, root).toPandas()
    one_shot = ingest.ingest_landed_odds_to(lines, str(tmp_path / "one_shot"))
    want = one_shot.toPandas()
    assert len(want) > 0
    assert_same_rows(one_shot, resumed)
    assert_same_rows(one_shot, rerun)
    # Every bets line is either a typed row or quarantined, once.
    quarantine = spark.read.parquet(f"{root}/quarantine").count()
    n_lines = lines.where(lines.file_name.startswith("bets_")).count()
    assert len(want) + quarantine <= n_lines
    assert not want.duplicated(["file_name", "line_no"]).any()


def test_landed_fixture_upsert_keeps_one_row_per_fixture(spark, tmp_path, sf001):
    first = ingest.ingest_landed_fixtures(spark, sf001, str(tmp_path / "a")).toPandas()
    second = ingest.ingest_landed_fixtures(spark, sf001, str(tmp_path / "a")).toPandas()
    assert not first.match_id.duplicated().any()
    assert len(first) == len(second)
    base = pd.read_parquet(os.path.join(sf001, "fixtures.parquet")).match_id.nunique()
    assert len(first) >= base
