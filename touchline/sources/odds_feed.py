"""Odds feed: nested snapshots of events -> bookmakers -> markets -> outcomes.

Each landed snapshot row is one event as fetched at ``fetched_at``. Flattening
keeps the array positions, because "the last quote in feed order wins" needs
an explicit order: (fetched_at, received_at, bookmaker, market, outcome
positions). Exact repeat rows carry identical order keys and values, so they
never change a last-wins result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from touchline.constants import DEFAULT_AS_OF, ODDS_TTL_HOURS, SHARP_BOOKMAKERS
from touchline.sources.warehouse import FEED_BOOKMAKER, SCHEMAS

EVENT_COLUMNS = ["event_id", "sport_key", "commence_time", "home_team", "away_team"]


def feed_schema() -> str:
    """Declared nested schema of a landed odds snapshot (for file and stream reads)."""
    return SCHEMAS["odds_snapshots"]


# One event as the odds API sends it: a JSON file holds an array of these.
RAW_EVENT_SCHEMA = (
    "id STRING, sport_key STRING, sport_title STRING, commence_time STRING, home_team STRING, "
    f"away_team STRING, bookmakers ARRAY<{FEED_BOOKMAKER}>"
)


def read_feed_json(spark, path: str) -> DataFrame:
    """Snapshot rows from raw feed files (``{sport}_{yyyyMMdd}.json``, one JSON
    array of events each), in the landed snapshot layout.

    A file is one snapshot: ``fetched_at`` and ``received_at`` are the file's
    own modification time, so rereading the same file gives the same snapshot,
    and ``snapshot_file`` is its name. An empty array gives no rows. Files are
    split across tasks like any other source; nothing is read on the driver.
    """
    return feed_json_snapshots(spark.read.schema(RAW_EVENT_SCHEMA).option("multiLine", True).json(path))


def feed_json_snapshots(raw: DataFrame) -> DataFrame:
    """Raw feed events (read with :data:`RAW_EVENT_SCHEMA`, batch or stream) in
    the snapshot layout, timed and named by their file."""
    return raw.select(
        F.col("id").alias("event_id"),
        F.col("_metadata.file_name").alias("snapshot_file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "sport_key", "commence_time", "home_team", "away_team", "bookmakers")


def read_feed_files(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed snapshots: raw feed JSON files (``fmt="json"``, see
    :func:`read_feed_json`) or snapshot tables in any file format with the
    declared nested schema."""
    if fmt == "json":
        return read_feed_json(spark, path)
    return spark.read.schema(feed_schema()).format(fmt).load(path)


def flatten_outcomes(snapshots: DataFrame) -> DataFrame:
    """One row per outcome, with the snapshot columns and array positions.

    Null or empty bookmaker, market and outcome lists give no rows. Prices and
    names are kept as given. ``feed_order`` is a struct that sorts in feed order.
    """
    per_book = snapshots.select(
        "event_id", "sport_key", "commence_time", "home_team", "away_team",
        "fetched_at", "received_at", "snapshot_file",
        F.posexplode("bookmakers").alias("book_pos", "book"))
    per_market = per_book.select(
        *[c for c in per_book.columns if c != "book"],
        F.col("book.key").alias("bookmaker"), F.col("book.title").alias("bookmaker_title"),
        F.posexplode("book.markets").alias("market_pos", "mkt"))
    per_outcome = per_market.select(
        *[c for c in per_market.columns if c != "mkt"],
        F.col("mkt.key").alias("market"),
        F.posexplode("mkt.outcomes").alias("outcome_pos", "outcome"))
    return per_outcome.select(
        *[c for c in per_outcome.columns if c != "outcome"],
        F.col("outcome.name").alias("selection"),
        F.col("outcome.price").alias("odds_decimal"),
        F.col("outcome.point").alias("point"),
    ).withColumn("feed_order", feed_order())


def feed_order() -> Column:
    return F.struct("fetched_at", "received_at", "book_pos", "market_pos", "outcome_pos")


def is_sharp(bookmaker: Column, sharp: tuple[str, ...] = SHARP_BOOKMAKERS) -> Column:
    return F.lower(bookmaker).isin(*sharp)


def odds_flatten(snapshots: DataFrame, sharp: tuple[str, ...] = SHARP_BOOKMAKERS) -> DataFrame:
    """Flat odds rows: one per quoted outcome, repeats kept, text untouched."""
    flat = flatten_outcomes(snapshots)
    return flat.select(
        "event_id", "sport_key", "commence_time", "home_team", "away_team", "bookmaker",
        is_sharp(F.col("bookmaker"), sharp).alias("is_sharp"),
        "market", "selection", "odds_decimal", "point", "fetched_at")


def has_outcome(bookmakers: Column) -> Column:
    """True when a bookmaker list holds at least one market with an outcome."""
    return F.exists(
        F.coalesce(bookmakers, F.array()),
        lambda b: F.exists(F.coalesce(b["markets"], F.array()),
                           lambda m: F.size(F.coalesce(m["outcomes"], F.array())) > 0))


def quoting_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows that yield at least one outcome."""
    return snapshots.filter(has_outcome(F.col("bookmakers")))


def unique_events(snapshots: DataFrame) -> DataFrame:
    """Distinct events of the feed, compared exactly as stored."""
    return quoting_snapshots(snapshots).select(*EVENT_COLUMNS).distinct()


def ingest_counts(snapshots: DataFrame) -> DataFrame:
    """What one load processes: distinct feed events and flattened outcome rows.

    A single aggregate: each snapshot row contributes its outcome count, and
    the distinct event tuple is counted exactly. Empty input gives zeros.
    """
    per_row = snapshots.select(
        *EVENT_COLUMNS,
        F.aggregate(
            F.coalesce(F.col("bookmakers"), F.array()), F.lit(0).cast("bigint"),
            lambda acc, b: acc + F.aggregate(
                F.coalesce(b["markets"], F.array()), F.lit(0).cast("bigint"),
                lambda acc2, m: acc2 + F.size(F.coalesce(m["outcomes"], F.array())).cast("bigint")),
        ).alias("n_outcomes"))
    quoting = per_row.filter(F.col("n_outcomes") > 0)
    # The struct is never null, so events with null fields are still counted.
    return quoting.agg(
        F.count_distinct(F.struct(*EVENT_COLUMNS)).cast("bigint").alias("matches_processed"),
        F.coalesce(F.sum("n_outcomes"), F.lit(0)).cast("bigint").alias("odds_processed"))


def feed_freshness(snapshots: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                   ttl_hours: float = ODDS_TTL_HOURS) -> DataFrame:
    """Per sport key: newest fetch at or before ``as_of``, its age and freshness."""
    as_of_lit = F.lit(as_of).cast("timestamp")
    latest = (snapshots.filter(F.col("fetched_at") <= as_of_lit)
              .groupBy("sport_key").agg(F.max("fetched_at").alias("last_fetched_at")))
    age = (F.unix_micros(as_of_lit) - F.unix_micros(F.col("last_fetched_at"))) / F.lit(3_600_000_000.0)
    return latest.select(
        "sport_key", "last_fetched_at",
        age.alias("age_hours"),
        (age < F.lit(float(ttl_hours))).alias("fresh"))


def land_files(files: DataFrame) -> dict[str, DataFrame]:
    """Typed event snapshots from the feed's raw files (file_id, file_name, fetched_at, body).

    A body has to be one complete JSON array of events; others are quarantined
    whole in ``bad_files`` with a reason, and events without an id in
    ``bad_events``. Equal files of one name count once, as first fetched. Of
    each event the version of the latest file stays (then of the larger
    file_id, then the later in the array). ``snapshots`` keep the nested
    bookmakers. Landing the same files again gives the same tables.
    """
    # A body followed by anything else is no longer the first of two elements once it stands in an array.
    whole = F.json_array_length("body").isNotNull() & (F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2)
    reason = (F.when(F.trim(F.coalesce("body", F.lit(""))) == "", "empty").when(F.coalesce(whole, F.lit(False)), None)
              .when(F.ltrim("body").startswith("{"), "not_an_array").otherwise("cut_off"))
    read = files.withColumn("reason", reason)
    good = read.filter("reason is null")
    first = (good.groupBy("file_name", F.sha2("body", 256)).agg(F.min_by("file_id", F.struct("fetched_at", "file_id")).alias("file_id"))
             .select("file_id"))
    events = (good.join(first, "file_id", "left_semi")
              .select("file_id", "file_name", "fetched_at", F.posexplode(F.from_json("body", ArrayType(StructType.fromDDL(RAW_EVENT_SCHEMA))))
                      .alias("position", "event")))
    named = F.coalesce(F.col("event.id") != "", F.lit(False))
    newest = (events.filter(named).groupBy(F.col("event.id").alias("event_id"))
              .agg(F.max_by(F.struct("event", "file_name", "fetched_at"), F.struct("fetched_at", "file_id", "position")).alias("s")))
    day, clock = (F.regexp_extract("s.event.commence_time", r"\A(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)Z?\z", i) for i in (1, 2))
    return {
        "snapshots": newest.select(
            "event_id", "s.event.sport_key",
            F.try_to_timestamp(F.concat_ws(" ", day, clock), F.lit("yyyy-MM-dd HH:mm:ss")).alias("commence_time"),
            "s.event.home_team", "s.event.away_team", "s.file_name", "s.fetched_at", "s.event.bookmakers"),
        "bad_files": read.filter("reason is not null").select("file_id", "file_name", "fetched_at", "reason", "body"),
        "bad_events": events.filter(~named).select("file_id", "file_name", "position", "event"),
    }


def count_quotes(bookmakers: Column) -> Column:
    """All outcomes within a bookmaker list."""
    per_market = lambda total, m: total + F.size(F.coalesce(m["outcomes"], F.array()))
    return F.aggregate(F.coalesce(bookmakers, F.array()), F.lit(0).cast("bigint"), lambda total, b: F.aggregate(
        F.coalesce(b["markets"], F.array()), total, per_market))
