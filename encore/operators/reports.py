"""Listening reports over fact rows and the per-track summary.

Every report is an aggregation whose partial step runs inside the scan tasks;
shares and rankings are applied only to the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import (
    FULL_PLAY_MS,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    ZONE_EDGES,
    ZONE_LABELS,
    capped_ms,
    duration_zone,
    round_ratio,
)
from encore.operators.ranking import (
    order_by_weekday,
    top_k,
    top_k_per_group,
    with_positions,
)


def _plays() -> F.Column:
    return F.count(F.lit(1))


def with_release_year(df: DataFrame) -> DataFrame:
    """Rows with a release year."""
    return df.where(F.col("release_year").isNotNull())


def with_release_country(df: DataFrame) -> DataFrame:
    """Rows with a release country: NULL and '' are dropped; blank-only values stay."""
    return df.where(F.col("release_country").isNotNull() & (F.col("release_country") != ""))


def with_share(
    df: DataFrame, value: str, scale: int = 1, within: Sequence[str] = (), share_col: str = "share_pct"
) -> DataFrame:
    """Append each row's percentage of the ``value`` total, rounded half up.

    Meant for aggregated rows: the total is a window sum over the whole frame,
    or over ``within`` groups when given.
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    return df.withColumn(share_col, round_ratio(value, total, scale=scale, times=100))


def release_mix(df: DataFrame) -> DataFrame:
    """Distinct played titles per release year and album format, by year.

    Accepts fact rows or the per-track summary; rows without a release year are
    left out and NULL titles are not counted.
    """
    return (
        with_release_year(df)
        .groupBy("release_year", "album_type")
        .agg(F.count_distinct("track_name").alias("song_count"))
        .orderBy(F.col("release_year").asc_nulls_last(), F.col("album_type").asc_nulls_last())
    )


def weekday_tempo(fact: DataFrame) -> DataFrame:
    """Mean pseudo tempo per weekday label, weighted by plays, Monday to Sunday first."""
    return order_by_weekday(fact.groupBy("end_day").agg(F.avg("bpm").alias("avg_bpm")))


def country_footprint(fact: DataFrame) -> DataFrame:
    """Distinct played album names per release country."""
    return with_release_country(fact).groupBy("release_country").agg(
        F.count_distinct("album_name").alias("cnt")
    )


def country_share(fact: DataFrame) -> DataFrame:
    """Each country's share of distinct played albums, in percent at one decimal."""
    return with_share(country_footprint(fact), "cnt")


def _plays_in(rows: DataFrame) -> F.Column:
    """Number of plays behind fact rows or behind the rows of a stored summary."""
    return F.sum("number_of_streams") if "number_of_streams" in rows.columns else _plays()


def top_tracks(rows: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most played titles, merged across albums, from fact rows or the per-track summary; ties by title."""
    counts = rows.groupBy("track_name").agg(_plays_in(rows).alias("freq"))
    return top_k(counts, "freq", k, ties=["track_name"])


def top_hits(albums: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` per-track summary rows with most plays, with their mean completion."""
    ranked = top_k(
        albums, "number_of_streams", k, ties=["track_name", "album_name", "album_type", "release_year"]
    )
    return ranked.select("track_name", "number_of_streams", "avg_percent_song_played")


def album_type_volume(rows: DataFrame) -> DataFrame:
    """Total plays per album format, largest first, from fact rows or the per-track summary."""
    return (
        rows.groupBy("album_type")
        .agg(_plays_in(rows).alias("total_streams"))
        .orderBy(F.col("total_streams").desc(), F.col("album_type").asc_nulls_last())
    )


def retention_zones(
    plays: DataFrame, edges: Sequence[int] = ZONE_EDGES, labels: Sequence[str] = ZONE_LABELS
) -> DataFrame:
    """Plays per duration zone; empty zones give no row.

    Every input row is counted, so callers drop NULL durations first when the
    input is the raw log.
    """
    return (
        plays.groupBy(duration_zone("played_ms", edges, labels).alias("duration_zone"))
        .agg(_plays().alias("log_cnt"))
    )


def retention_share(plays: DataFrame) -> DataFrame:
    """Duration zones with each zone's share of all plays (the longest zone's is the
    rate of plays reaching two minutes)."""
    return with_share(retention_zones(plays), "log_cnt")


def monthly_volume(rows: DataFrame, by_year: bool = False) -> DataFrame:
    """Plays per calendar month, from rows or a summary with year and month; years are merged unless ``by_year``."""
    keys = ["year", "month"] if by_year else ["month"]
    return (
        rows.groupBy(*keys)
        .agg(_plays_in(rows).alias("stream_velocity"))
        .orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    )


def peak_and_trough(monthly: DataFrame) -> DataFrame:
    """The busiest and the quietest month of :func:`monthly_volume`; ties to the smaller month."""
    months = monthly.where(F.col("month").isNotNull())
    peak = months.orderBy(F.col("stream_velocity").desc(), F.col("month").asc()).limit(1)
    trough = months.orderBy(F.col("stream_velocity").asc(), F.col("month").asc()).limit(1)
    cols = [F.col("month"), F.col("stream_velocity")]
    return peak.select(F.lit("peak").alias("kind"), *cols).unionByName(
        trough.select(F.lit("trough").alias("kind"), *cols)
    )


def formats_per_year(df: DataFrame) -> DataFrame:
    """Distinct album formats per release year, among rows with a release year."""
    return (
        with_release_year(df)
        .groupBy("release_year")
        .agg(F.count_distinct("album_type").alias("format_count"))
    )


def top_tracks_per_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played titles in each year and month with a known month."""
    counts = (
        fact.where(F.col("month").isNotNull())
        .groupBy("year", "month", "track_name")
        .agg(_plays().alias("plays"))
    )
    ranked = top_k_per_group(counts, ["year", "month"], "plays", k, ties=["track_name"])
    return ranked.select("year", "month", F.col("rank").cast("int"), "track_name", "plays")


def top_tracks_by_album_type(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played titles within each album format."""
    counts = fact.groupBy("album_type", "track_name").agg(_plays().alias("plays"))
    ranked = top_k_per_group(counts, ["album_type"], "plays", k, ties=["track_name"])
    return ranked.select("album_type", F.col("rank").cast("int"), "track_name", "plays")


def track_frequency_vs_completion(fact: DataFrame, full_ms: int = FULL_PLAY_MS) -> DataFrame:
    """Per title: plays, mean capped completion and share of full plays."""
    agg = fact.groupBy("track_name").agg(
        _plays().alias("plays"),
        F.sum(capped_ms("played_ms", full_ms)).alias("capped"),
        F.count_if(F.col("played_ms") >= full_ms).alias("full"),
    )
    return agg.select(
        "track_name",
        "plays",
        round_ratio("capped", F.col("plays") * full_ms, times=100).alias("completion_pct"),
        round_ratio("full", "plays", times=100).alias("full_play_pct"),
    )


def format_share_by_year(fact: DataFrame) -> DataFrame:
    """Each album format's share of a listening year's plays."""
    counts = fact.groupBy("year", "album_type").agg(_plays().alias("plays"))
    return with_share(counts, "plays", within=["year"])


def country_albums_by_release_year(fact: DataFrame) -> DataFrame:
    """Distinct played albums per release year and release country."""
    return (
        with_release_country(with_release_year(fact))
        .groupBy("release_year", "release_country")
        .agg(F.count_distinct("album_name").alias("album_count"))
    )


def listening_by_hour(fact: DataFrame) -> DataFrame:
    """Plays and played minutes per Pacific-time hour of day."""
    agg = fact.groupBy("end_hour_pst").agg(_plays().alias("plays"), F.sum("played_ms").alias("s"))
    return agg.select(
        "end_hour_pst", "plays", round_ratio("s", F.lit(MS_PER_MINUTE)).alias("total_minutes")
    )


def weekday_hour_grid(fact: DataFrame) -> DataFrame:
    """Plays per weekday label and UTC hour; combinations without plays give no row."""
    return (
        fact.groupBy("end_day", "end_hour_utc")
        .agg(_plays().alias("plays"))
    )


def daily_play_totals(cleaned: DataFrame) -> DataFrame:
    """Plays and played milliseconds per supplied calendar day, dated rows only."""
    return (
        cleaned.where(F.col("end_year").isNotNull())
        .groupBy("end_year", "end_month", "end_date")
        .agg(_plays().alias("plays"), F.sum("played_ms").alias("total_ms"))
    )


def album_completion_ranking(fact: DataFrame, full_ms: int = FULL_PLAY_MS) -> DataFrame:
    """Albums by mean capped completion, then plays, then name; positions 1..n."""
    agg = fact.groupBy("album_name").agg(
        _plays().alias("plays"), F.sum(capped_ms("played_ms", full_ms)).alias("capped")
    )
    scored = agg.select(
        "album_name",
        "plays",
        round_ratio("capped", F.col("plays") * full_ms, times=100).alias("completion_pct"),
    )
    order = [F.col("completion_pct").desc_nulls_last(), F.col("plays").desc(), F.col("album_name").asc_nulls_last()]
    ranked = with_positions(scored, order)
    return ranked.select("album_name", "plays", "completion_pct", "position")


def release_year_play_volume(fact: DataFrame) -> DataFrame:
    """Plays and listening hours by release year of the played album."""
    agg = fact.groupBy("release_year").agg(_plays().alias("plays"), F.sum("played_ms").alias("s"))
    return agg.select(
        "release_year", "plays", round_ratio("s", F.lit(MS_PER_HOUR)).alias("total_hours")
    )


def weekday_volume(fact: DataFrame) -> DataFrame:
    """Plays per weekday label, Monday to Sunday first, then other labels, then NULL."""
    return order_by_weekday(fact.groupBy("end_day").agg(_plays().alias("plays")))


def track_album_spread(fact: DataFrame) -> DataFrame:
    """On how many distinct albums each played title appears, with its plays."""
    return fact.groupBy("track_name").agg(
        F.count_distinct("album_name").alias("album_count"), _plays().alias("plays")
    )


def artist_credit_volume(fact: DataFrame, separator: str = ",") -> DataFrame:
    """Plays per credited artist, splitting collaboration credits on ``separator``.

    A play credited to several artists counts once for each of them, as a
    shared play; a play with exactly one credit is a solo play. Credits are
    trimmed of surrounding blanks and empty credits are dropped. Plays without
    an artist count under a NULL artist, as neither solo nor shared.
    """
    credits = F.filter(
        F.transform(F.split(F.col("artist_name"), separator, -1), lambda c: F.trim(c)), lambda c: c != ""
    )
    rows = fact.select(
        F.explode_outer(credits).alias("artist"),
        F.size(credits).alias("_credits"),
        "played_ms",
    )
    agg = rows.groupBy("artist").agg(
        _plays().alias("plays"),
        F.count_if(F.col("_credits") == 1).alias("solo_plays"),
        F.count_if(F.col("_credits") > 1).alias("shared_plays"),
        F.sum("played_ms").alias("s"),
    )
    return agg.select(
        "artist", "plays", "solo_plays", "shared_plays", round_ratio("s", F.lit(MS_PER_HOUR)).alias("total_hours")
    )


def release_year_completion(fact: DataFrame, full_ms: int = FULL_PLAY_MS) -> DataFrame:
    """Per release year of the played album: plays, mean capped completion, share of full plays."""
    agg = fact.groupBy("release_year").agg(
        _plays().alias("plays"),
        F.sum(capped_ms("played_ms", full_ms)).alias("capped"),
        F.count_if(F.col("played_ms") >= full_ms).alias("full"),
    )
    return agg.select(
        "release_year",
        "plays",
        round_ratio("capped", F.col("plays") * full_ms, times=100).alias("completion_pct"),
        round_ratio("full", "plays", times=100).alias("full_play_pct"),
    )


def listening_streaks(fact: DataFrame) -> DataFrame:
    """Per calendar year of play: days with plays and the longest run of consecutive such days.

    Days come from the supplied year, month and day of month (rows whose parts
    do not form a real date are left out). Consecutive days share the value
    ``date - row number``, so each run is one group; the work is on distinct
    days (at most 366 per year), never on plays.
    """
    day = F.try_make_timestamp_ntz(
        F.col("end_year"), F.col("end_month"), F.col("end_date"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")
    days = fact.select(day.alias("day")).where(F.col("day").isNotNull()).distinct()
    by_year = Window.partitionBy(F.year("day")).orderBy("day")
    runs = days.select(
        F.year("day").alias("play_year"),
        "day",
        F.date_sub(F.col("day"), F.row_number().over(by_year)).alias("_run"),
    )
    lengths = runs.groupBy("play_year", "_run").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start")
    )
    # Structs compare field by field: the longest run wins, then the earliest start.
    best = F.max(F.struct(F.col("length"), (-F.unix_date("start")).alias("neg_start")))
    return (
        lengths.groupBy("play_year")
        .agg(F.sum("length").alias("days_with_plays"), best.alias("_best"))
        .select(
            F.col("play_year").cast("int").alias("play_year"),
            F.col("days_with_plays").cast("long").alias("days_with_plays"),
            F.col("_best.length").alias("longest_streak_days"),
            F.date_from_unix_date(-F.col("_best.neg_start")).alias("longest_streak_start"),
        )
    )
