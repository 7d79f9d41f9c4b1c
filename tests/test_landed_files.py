"""Raw feed files: unreadable ones and events without an id are set aside with a reason."""

import datetime as dt
import json

from touchline.sources.odds_feed import count_quotes, land_files
from touchline.sources.warehouse import SCHEMAS

from .tables import T0


def test_files_are_landed_or_set_aside(spark):
    def event(i, home="A", **more):
        return {"id": i, "sport_key": "s", "commence_time": "2024-01-01T10:00:00Z", "home_team": home, "away_team": "B", **more}

    books = [{"key": "k", "markets": [{"key": "h2h", "outcomes": [{"name": "A", "price": 2}, {"name": "B", "price": None}]}, {"key": "x"}]}, {"key": "l"}]
    one = json.dumps([event("1"), event("2", bookmakers=books), event("1", "later in the array")])
    # Deliberately corrupted for the test: cut off, empty, an error object, text after the array.
    bodies = [("a", one), ("a", one), ("b", json.dumps([event("2", "newer", commence_time="1/1/2024"), event(""), {"x": 1}], indent=2)),
              ("c", one[:-20]), ("d", ""), ("e", '{"message": "quota"}'), ("f", one + "]"), ("g", "[]"), ("h", one + one)]
    files = spark.createDataFrame([(i, name, T0 + dt.timedelta(hours=i), body) for i, (name, body) in enumerate(bodies)],
                                  SCHEMAS["odds_feed_files"])
    landed = land_files(files)
    got = {r.event_id: r for r in landed["snapshots"].withColumn("n", count_quotes(landed["snapshots"].bookmakers)).collect()}
    assert {k: (r.home_team, r.file_name, r.n) for k, r in got.items()} == {"1": ("later in the array", "a", 0), "2": ("newer", "b", 0)}
    assert got["2"].commence_time is None and got["1"].commence_time is not None
    assert {(r.file_id, r.reason) for r in landed["bad_files"].collect()} == {
        (3, "cut_off"), (4, "empty"), (5, "not_an_array"), (6, "cut_off"), (8, "cut_off")}
    assert {(r.file_id, r.position) for r in landed["bad_events"].collect()} == {(2, 1), (2, 2)}
    alone = land_files(files.filter("file_id = 0"))["snapshots"]
    assert alone.filter("event_id = '2'").select(count_quotes(alone.bookmakers)).first()[0] == 2
