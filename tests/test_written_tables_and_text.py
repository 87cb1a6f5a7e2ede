"""Written tables and saved progress, landed lines, decimal text, wide column names
and constant feature columns."""

from __future__ import annotations

import random
import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from matchlake.operators.features import odds_features_wide, wide_columns
from matchlake.operators.forecasts import shortest_decimal
from matchlake.plans.tables import write_table
from matchlake.sources.landing import parse_fixture_lines, parse_odds_lines


def test_an_earlier_result_stays_readable(spark, tmp_path):
    first = write_table(spark.range(3), "numbers", str(tmp_path))
    second = write_table(spark.range(5), "numbers", str(tmp_path))
    assert (first.count(), second.count()) == (3, 5)


def test_tables_have_the_same_home_in_every_session(tmp_path):
    code = ("from matchlake.session import local_session, table_path; import sys; "
            "s = local_session(1, 1, '1g', {'spark.checkpoint.dir': sys.argv[1]}); print('AT', table_path(s, 'x'))")
    found = {re.search("AT (.*)", subprocess.run([sys.executable, "-c", code, str(tmp_path)], check=True, text=True,
                                                 capture_output=True).stdout)[1] for _ in range(2)}
    assert found == {f"{tmp_path}/tables/x"}


def test_odds_records_are_judged_by_their_fields(spark):
    """The lines are made up for the test."""
    lines = [("bets_1.csv", 1, "match,source"), ("bets_1.csv", 2, "7,A,1500000000,odd_1,1.5\r"),
             ("bets_1.csv", 3, "7,A,1500000000,odd_1,1.5\r\r"), ("bets_2.csv", 2, "8,B,1,odd_x,N/A")]
    got = parse_odds_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert {(r["file_name"], r["line_no"]): r["reason"] for r in got.collect()} == {
        ("bets_1.csv", 2): None, ("bets_1.csv", 3): "bad_value", ("bets_2.csv", 2): "bad_value"}


def test_a_score_beyond_int_is_a_bad_line(spark):
    """The lines are made up for the test."""
    header = ("match_id,epoch,league_id,match_status,match_hometeam_id,match_hometeam_name,match_hometeam_score,"
              "match_awayteam_id,match_awayteam_name,match_awayteam_score")
    lines = [("matches_1.csv", 1, header), ("matches_1.csv", 2, "1,2,3,Finished,4,A,99999999999,5,B,0")]
    got = parse_fixture_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [r["reason"] for r in got.collect()] == ["bad_match_hometeam_score"]


def test_decimal_text_keeps_every_digit(spark):
    rng = random.Random(1)
    values = [0.25, 0.1, 0.0005, 0.00012345678901234567, 1e-7, 5e-324, 1.0, 0.0, 1e7, 12345678.5, 1.5e20, -2.5e-9]
    values += [rng.random() * 10 ** rng.randint(-12, 12) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", shortest_decimal(F.col("x")).alias("t"))
    for r in rows.collect():
        assert re.fullmatch(r"-?\d+\.\d+", r["t"]) and float(r["t"]) == r["x"]
        assert len(r["t"].replace(".", "").strip("-0")) <= 17


def test_source_names_that_clash_get_numbers(spark):
    rows = [(1, s, "odd_1", "min", float(i)) for i, s in enumerate(["Bet", "BET", "A-B", "A.B", "A_B"])]
    filled = spark.createDataFrame(rows, "match_id long, odd_bookmakers string, variable string, stat string, value double")
    names = [f"{r[1]}_odd_1_min" for r in rows]
    wide = odds_features_wide(filled, names)
    row, columns = wide.first(), wide_columns(names)
    assert len({c.lower() for c in wide.columns}) == 6
    assert [row[columns[n]] for n in names] == [0.0, 1.0, 2.0, 3.0, 4.0]
