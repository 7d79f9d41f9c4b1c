"""Odds feed flattening and loads, result files, match API and xG pages."""

from __future__ import annotations

import datetime as dt
from touchline.sources import odds_feed
from touchline.sources import results_csv as rcsv
from touchline.sources.warehouse import SCHEMAS

from .tables import T0

FETCHED = dt.datetime(2024, 1, 15, 12, tzinfo=dt.timezone.utc)


def snapshot(event_id="event_123", prices=(2.10, 3.40, 3.50), fetched=FETCHED, received=None, book="pinnacle",
             commence="2024-01-15T20:00:00Z"):
    outcomes = [("Real Madrid", prices[0], None), ("Draw", prices[1], None), ("Barcelona", prices[2], None)]
    books = [(book, book.title(), None, [("h2h", None, outcomes)])]
    return (event_id, "soccer_epl_20240115.json", fetched, received or fetched, "soccer_epl", commence,
            "Real Madrid", "Barcelona", books)


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["odds_snapshots"])


def test_flatten_one_row_per_outcome(spark):
    snaps = snapshots_df(spark, [snapshot(), snapshot(), ("e2", "f", FETCHED, FETCHED, "soccer_epl", "x", "A", "B", [])])
    flat = odds_feed.odds_flatten(snaps).collect()
    assert len(flat) == 6  # the exact repeat row is kept; the empty event gives nothing
    assert all(r["is_sharp"] for r in flat)
    assert {r["selection"] for r in flat} == {"Real Madrid", "Draw", "Barcelona"}
    counts = odds_feed.ingest_counts(snaps).first()
    assert (counts["matches_processed"], counts["odds_processed"]) == (1, 6)


def test_empty_feed_counts_zero(spark):
    counts = odds_feed.ingest_counts(snapshots_df(spark, [])).first()
    assert (counts["matches_processed"], counts["odds_processed"]) == (0, 0)


def _dims(spark):
    leagues = spark.createDataFrame([(1, "soccer_epl", "EPL", "soccer", None, True, "PL", None, "e0", T0)],
                                    SCHEMAS["leagues"])
    teams = spark.createDataFrame([(1, "real_madrid", "Real Madrid", None, None, T0)], SCHEMAS["teams"])
    books = spark.createDataFrame([(1, "pinnacle", "Pinnacle", True, T0)], SCHEMAS["bookmakers"])
    return leagues, teams, books


def test_result_files_both_layouts(spark):
    lines = [
        ("e0_2021-2022.csv", 1, "Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG"),
        ("e0_2021-2022.csv", 2, 'E0,15/08/98,15:00,"Arsenal",Chelsea,0,0,D,0,0'),
        ("e0_2021-2022.csv", 3, "E0,5/8/23,15:00,Arsenal,Spurs,NA,-,D,0,0"),
        ("e0_2021-2022.csv", 4, "E0,31/02/23,15:00,Arsenal,Leeds,1,2,A,0,0"),
        ("e0_2021-2022.csv", 5, ",,,,,,,,,"),
        ("e0_2021-2022.csv", 6, "E0,01/01/2022,15:00,Arsenal,Wolves,2.5,1,H,0,0"),
        ("sp_2021-2022.csv", 1, "Country,League,Season,Date,Time,Home,Away,HG,AG,Res"),
        ("sp_2021-2022.csv", 2, "Spain,Liga,2021/2022,2022-1-9,20:00,Betis,Sevilla,3,0,H"),
        ("x_2021-2022.csv", 1, "<!DOCTYPE html>"),
        ("x_2021-2022.csv", 2, "<html>,a,b,c</html>"),
    ]
    df = spark.createDataFrame(lines, SCHEMAS["result_csv_lines"])
    parsed = {r["line_no"] if r["source_file"].startswith("e0") else -r["line_no"]: r
              for r in rcsv.parse_lines(df).collect()}
    assert set(parsed) == {2, 3, 4, 6, -2}
    assert (parsed[2]["home_team"], parsed[2]["home_goals"], parsed[2]["away_goals"]) == ("Arsenal", 0, 0)
    assert parsed[3]["home_goals"] is None and parsed[3]["away_goals"] is None
    assert parsed[6]["home_goals"] is None and parsed[6]["away_goals"] == 1
    assert (parsed[-2]["home_team"], parsed[-2]["home_goals"]) == ("Betis", 3)
    keyed = {(r["source_file"], r["line_no"]): r for r in rcsv.key_lines(rcsv.parse_lines(df)).collect()}
    assert keyed[("e0_2021-2022.csv", 2)]["match_key"] == "1998-08-15_Arsenal_Chelsea"
    assert keyed[("e0_2021-2022.csv", 3)]["match_key"] == "2023-08-05_Arsenal_Spurs"
    assert keyed[("e0_2021-2022.csv", 4)]["rejected"] is True
    assert keyed[("sp_2021-2022.csv", 2)]["match_key"] == "2022-01-09_Betis_Sevilla"


def test_raw_feed_json_files_read_as_snapshots(spark):
    """Raw feed files (made up for the test) read in the snapshot layout, one snapshot per file."""
    import json
    import os

    from touchline.session import new_output_path

    folder = new_output_path(spark, "tests", "feed_json")
    os.makedirs(folder)
    event = {"id": "ev1", "sport_key": "soccer_epl", "sport_title": "EPL", "commence_time": "2024-01-15T20:00:00Z",
             "home_team": "Real Madrid", "away_team": "Barcelona",
             "bookmakers": [{"key": "pinnacle", "title": "Pinnacle", "last_update": "x", "markets": [
                 {"key": "h2h", "last_update": "x", "outcomes": [
                     {"name": "Real Madrid", "price": 2.1}, {"name": "Draw", "price": 3.4},
                     {"name": "Barcelona", "price": 3.5}]}]}]}
    no_books = {**event, "id": "ev2", "bookmakers": []}
    with open(f"{folder}/soccer_epl_20240115.json", "w") as fh:
        json.dump([event, no_books], fh, indent=2)
    with open(f"{folder}/soccer_epl_20240116.json", "w") as fh:
        json.dump([], fh)
    snaps = odds_feed.read_feed_files(spark, folder, fmt="json")
    assert snaps.columns == [f.name for f in snapshots_df(spark, []).schema.fields]
    rows = snaps.collect()
    assert sorted(r["event_id"] for r in rows) == ["ev1", "ev2"]
    assert {r["snapshot_file"] for r in rows} == {"soccer_epl_20240115.json"}
    assert all(r["fetched_at"] is not None and r["fetched_at"] == r["received_at"] for r in rows)
    flat = odds_feed.odds_flatten(snaps).collect()
    assert sorted((r["selection"], r["odds_decimal"]) for r in flat) == [
        ("Barcelona", 3.5), ("Draw", 3.4), ("Real Madrid", 2.1)]
    again = odds_feed.read_feed_files(spark, folder, fmt="json").select("event_id", "fetched_at").collect()
    assert sorted(map(tuple, again)) == sorted((r["event_id"], r["fetched_at"]) for r in rows)
