"""Landed zip archives: the last landing of each file counts, whatever the order."""

from __future__ import annotations

import itertools
import zipfile

from matchlake.plans.ingest import landed_odds, refresh_landed_odds
from matchlake.sources.archives import read_archives

HEADER = "﻿match_id,odd_bookmakers,odd_epoch,variable,value\r\n"
#: Made-up landings: (landing_id, file name, lines after the header).
LANDINGS = [
    (None, "bets_a.csv", ["1,One,100,odd_1,1.5\r", "", "2,\"Two, Ltd\",100,odd_x,3.5", "3,One,100,odd_2,N/A"]),
    (None, "bets_b.csv", ["7,One,100,odd_1,2.0", "7,One,100,odd_1,2.0"]),
    (None, "bets_c.csv", ["9,One,100,odd_1,2.0"]),
    (None, "matches_a.csv", ["1,2,3"]),
    (4, "bets_a.csv", ["1,One,100,odd_1,1.6"]),
    (11, "bets_a.csv", ["broken", "5,Five,100,odd_1,1.7"]),
    (5, "bets_b.csv", []),
]
ROWS = {("bets_a.csv", 3, 11, 5, "Five", 100, "odd_1", 1.7), ("bets_c.csv", 2, None, 9, "One", 100, "odd_1", 2.0)}


def land(folder, landings) -> str:
    for number, name, lines in landings:
        part = folder / f"landing_id={'__HIVE_DEFAULT_PARTITION__' if number is None else number}"
        part.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(part / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(f"data/{name}", HEADER + "".join(f"{line}\n" for line in lines))
    return str(folder)


def rows(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()), key=str)


def test_any_order_of_landings_gives_the_last_ones(spark, tmp_path):
    for turn, size in enumerate((7, 2)):
        order = LANDINGS[:: -1 if turn else 1]
        root = str(tmp_path / f"table{turn}")
        for i, part in enumerate(itertools.batched(order, size)):
            archives = read_archives(spark, land(tmp_path / f"{turn}-{i}", part))
            found = refresh_landed_odds(archives, root)
        assert rows(found) == sorted(ROWS, key=str)
        assert rows(landed_odds(spark, root, "quarantine")) == [("bets_a.csv", 2, 11, "broken", "field_count")]
        # the last archives come again
        assert rows(refresh_landed_odds(archives, root)) == sorted(ROWS, key=str)


def test_a_stopped_ingest_is_completed(spark, tmp_path, monkeypatch):
    from matchlake.plans import ingest

    root, write = str(tmp_path / "table"), ingest._write_by_file
    first = read_archives(spark, land(tmp_path / "first", LANDINGS[:4]))
    before = rows(refresh_landed_odds(first, root))
    later = read_archives(spark, land(tmp_path / "later", LANDINGS[4:]))

    def stop(df, path, *more):
        if path.endswith("quarantine"):
            raise InterruptedError
        write(df, path, *more)

    monkeypatch.setattr(ingest, "_write_by_file", stop)
    try:
        refresh_landed_odds(later, root)
        raise AssertionError("not stopped")
    except InterruptedError:
        assert rows(landed_odds(spark, root)) == before  # nothing of it shows yet
    monkeypatch.setattr(ingest, "_write_by_file", write)
    assert rows(refresh_landed_odds(later, root)) == sorted(ROWS, key=str)
