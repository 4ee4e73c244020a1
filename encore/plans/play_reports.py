"""Listening reports computed from the play log in a data folder.

Each job reads ``plays``, cleans it into fact rows (a narrow scan with the
cleaning predicates pushed into the Parquet reader) and applies one report
operator. Nothing is collected; the caller decides the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import approximate, decay, reports, summaries, variance
from encore.operators.cleaning import build_fact, clean_plays, fact_from_plays
from encore.plans.sql_text import FACT_CTE, WEEKDAY_ORDER, ZONE, ratio
from encore.sources.tables import read_plays


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, dated fact rows of the play log in ``data_dir``."""
    return fact_from_plays(read_plays(spark, data_dir))


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-track album summary of the play log in ``data_dir``."""
    return summaries.album_track_metrics(fact_rows(spark, data_dir))


def release_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.release_mix(fact_rows(spark, data_dir))


def weekday_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_tempo(fact_rows(spark, data_dir))


def weekday_tempo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the mean tempo really differs between weekdays."""
    return variance.weekday_tempo_test(clean_plays(read_plays(spark, data_dir)))


def country_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_footprint(fact_rows(spark, data_dir))


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_share(fact_rows(spark, data_dir))


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tracks(fact_rows(spark, data_dir))


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_hits(album_summary(spark, data_dir))


def album_type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.album_type_volume(fact_rows(spark, data_dir))


def retention_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_zones(fact_rows(spark, data_dir))


def retention_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_share(fact_rows(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_volume(fact_rows(spark, data_dir))


def monthly_volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_volume(fact_rows(spark, data_dir), by_year=True)


def peak_and_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_and_trough(reports.monthly_volume(fact_rows(spark, data_dir)))


def formats_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.formats_per_year(fact_rows(spark, data_dir))


def top_tracks_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tracks_per_month(fact_rows(spark, data_dir))


def top_tracks_by_album_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tracks_by_album_type(fact_rows(spark, data_dir))


def track_frequency_vs_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.track_frequency_vs_completion(fact_rows(spark, data_dir))


def format_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.format_share_by_year(fact_rows(spark, data_dir))


def country_albums_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_albums_by_release_year(fact_rows(spark, data_dir))


def listening_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.listening_by_hour(fact_rows(spark, data_dir))


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_grid(fact_rows(spark, data_dir))


def daily_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_play_totals(clean_plays(read_plays(spark, data_dir)))


def album_completion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.album_completion_ranking(fact_rows(spark, data_dir))


def release_year_play_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.release_year_play_volume(fact_rows(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_volume(fact_rows(spark, data_dir))


def track_album_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.track_album_spread(fact_rows(spark, data_dir))


def album_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return decay.album_decay_curve(fact_rows(spark, data_dir))


def album_fade_rates(
    spark: SparkSession, data_dir: str, first: tuple[int, int] = (2025, 4), last: tuple[int, int] = (2026, 4)
) -> DataFrame:
    """How fast each album's monthly plays fade within the log's period."""
    plays = clean_plays(read_plays(spark, data_dir))
    return decay.album_fade_rates(build_fact(plays), first, last)


def post_release_decay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return decay.post_release_decay_model(fact_rows(spark, data_dir))


def approx_distinct_tracks_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_tracks_per_month(fact_rows(spark, data_dir))


def approx_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_tracks(fact_rows(spark, data_dir))


def play_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.play_duration_quantiles(fact_rows(spark, data_dir))


def artist_credit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.artist_credit_volume(fact_rows(spark, data_dir))


def release_year_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.release_year_completion(fact_rows(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.listening_streaks(clean_plays(read_plays(spark, data_dir)).where("end_year IS NOT NULL"))


# Plain-SQL statements of the reports' results (see encore.plans.sql_text).

RELEASE_MIX_SQL = FACT_CTE + """SELECT release_year, album_type, count(DISTINCT track_name) AS song_count
FROM fact WHERE release_year IS NOT NULL GROUP BY release_year, album_type ORDER BY release_year"""

WEEKDAY_TEMPO_SQL = FACT_CTE + f"""SELECT end_day, avg(bpm)::DOUBLE AS avg_bpm FROM fact GROUP BY end_day
ORDER BY {WEEKDAY_ORDER.format(c='end_day')}, end_day"""

COUNTRY_FOOTPRINT_SQL = FACT_CTE + """SELECT release_country, count(DISTINCT album_name) AS cnt FROM fact
WHERE release_country IS NOT NULL AND release_country <> '' GROUP BY release_country"""

TOP_TRACKS_SQL = FACT_CTE + """SELECT track_name, count(*) AS freq FROM fact GROUP BY track_name
ORDER BY freq DESC, track_name ASC NULLS LAST LIMIT 15"""

_ALBUM_ROWS = f"""albums AS (
    SELECT release_year, album_type, album_name, track_name, bpm, count(*) AS number_of_streams,
        {ratio('sum(least(played_ms, 180000))', 'count(*) * 180000', times=100)} AS avg_percent_song_played
    FROM fact GROUP BY release_year, album_type, album_name, track_name, bpm
)
"""

TOP_HITS_SQL = FACT_CTE + ", " + _ALBUM_ROWS + """SELECT track_name, number_of_streams, avg_percent_song_played
FROM albums ORDER BY number_of_streams DESC, track_name ASC NULLS LAST, album_name ASC NULLS LAST,
    album_type ASC NULLS LAST, release_year ASC NULLS LAST LIMIT 8"""

ALBUM_TYPE_VOLUME_SQL = FACT_CTE + """SELECT album_type, count(*) AS total_streams FROM fact GROUP BY album_type
ORDER BY total_streams DESC"""

RETENTION_ZONES_SQL = FACT_CTE + f"""SELECT {ZONE} AS duration_zone, count(*) AS log_cnt FROM fact
GROUP BY duration_zone"""

MONTHLY_VOLUME_SQL = FACT_CTE + """SELECT month, count(*) AS stream_velocity FROM fact GROUP BY month
ORDER BY month NULLS LAST"""

MONTHLY_VOLUME_BY_YEAR_SQL = FACT_CTE + """SELECT year, month, count(*) AS stream_velocity FROM fact
GROUP BY year, month ORDER BY year, month NULLS LAST"""

COUNTRY_SHARE_SQL = FACT_CTE + f""", c AS (
    SELECT release_country, count(DISTINCT album_name) AS cnt FROM fact
    WHERE release_country IS NOT NULL AND release_country <> '' GROUP BY release_country
)
SELECT release_country, cnt, {ratio('cnt', '(SELECT sum(cnt) FROM c)', scale=1, times=100)} AS share_pct FROM c"""

RETENTION_SHARE_SQL = FACT_CTE + f"""SELECT {ZONE} AS duration_zone, count(*) AS log_cnt,
    {ratio('count(*)', '(SELECT count(*) FROM fact)', scale=1, times=100)} AS share_pct
FROM fact GROUP BY duration_zone"""

PEAK_AND_TROUGH_SQL = FACT_CTE + """, m AS (
    SELECT month, count(*) AS stream_velocity FROM fact WHERE month IS NOT NULL GROUP BY month
)
(SELECT 'peak' AS kind, month, stream_velocity FROM m ORDER BY stream_velocity DESC, month LIMIT 1)
UNION ALL
(SELECT 'trough' AS kind, month, stream_velocity FROM m ORDER BY stream_velocity ASC, month LIMIT 1)"""

FORMATS_PER_YEAR_SQL = FACT_CTE + """SELECT release_year, count(DISTINCT album_type) AS format_count FROM fact
WHERE release_year IS NOT NULL GROUP BY release_year ORDER BY release_year"""

TOP_TRACKS_PER_MONTH_SQL = FACT_CTE + """, c AS (
    SELECT year, month, track_name, count(*) AS plays FROM fact WHERE month IS NOT NULL
    GROUP BY year, month, track_name
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, track_name ASC NULLS LAST) AS rank
    FROM c
)
SELECT year, month, rank::INTEGER AS rank, track_name, plays FROM r WHERE rank <= 5"""

TRACK_FREQUENCY_VS_COMPLETION_SQL = FACT_CTE + f"""SELECT track_name, count(*) AS plays,
    {ratio('sum(least(played_ms, 180000))', 'count(*) * 180000', times=100)} AS completion_pct,
    {ratio('count(*) FILTER (WHERE played_ms >= 180000)', 'count(*)', times=100)} AS full_play_pct
FROM fact GROUP BY track_name"""

FORMAT_SHARE_BY_YEAR_SQL = FACT_CTE + f""", c AS (
    SELECT year, album_type, count(*) AS plays FROM fact GROUP BY year, album_type
)
SELECT year, album_type, plays,
    {ratio('plays', 'sum(plays) OVER (PARTITION BY year)', scale=1, times=100)} AS share_pct
FROM c"""

COUNTRY_ALBUMS_BY_RELEASE_YEAR_SQL = FACT_CTE + """SELECT release_year, release_country,
    count(DISTINCT album_name) AS album_count
FROM fact WHERE release_year IS NOT NULL AND release_country IS NOT NULL AND release_country <> ''
GROUP BY release_year, release_country"""

LISTENING_BY_HOUR_SQL = FACT_CTE + f"""SELECT end_hour_pst, count(*) AS plays,
    {ratio('sum(played_ms)', '60000')} AS total_minutes
FROM fact GROUP BY end_hour_pst"""

WEEKDAY_HOUR_GRID_SQL = FACT_CTE + """SELECT end_day, end_hour_utc, count(*) AS plays FROM fact
GROUP BY end_day, end_hour_utc"""

DAILY_PLAY_TOTALS_SQL = FACT_CTE + """SELECT year AS end_year, month AS end_month, end_date, count(*) AS plays,
    sum(played_ms)::BIGINT AS total_ms
FROM fact GROUP BY year, month, end_date"""

ALBUM_COMPLETION_RANKING_SQL = FACT_CTE + f""", a AS (
    SELECT album_name, count(*) AS plays,
        {ratio('sum(least(played_ms, 180000))', 'count(*) * 180000', times=100)} AS completion_pct
    FROM fact GROUP BY album_name
)
SELECT album_name, plays, completion_pct,
    row_number() OVER (ORDER BY completion_pct DESC, plays DESC, album_name ASC NULLS LAST)::INTEGER AS position
FROM a ORDER BY position"""

TOP_TRACKS_BY_ALBUM_TYPE_SQL = FACT_CTE + """, c AS (
    SELECT album_type, track_name, count(*) AS plays FROM fact GROUP BY album_type, track_name
), r AS (
    SELECT *, row_number() OVER (PARTITION BY album_type ORDER BY plays DESC, track_name ASC NULLS LAST) AS rank
    FROM c
)
SELECT album_type, rank::INTEGER AS rank, track_name, plays FROM r WHERE rank <= 3"""

RELEASE_YEAR_PLAY_VOLUME_SQL = FACT_CTE + f"""SELECT release_year, count(*) AS plays,
    {ratio('sum(played_ms)', '3600000')} AS total_hours
FROM fact GROUP BY release_year"""

ALBUM_DECAY_CURVE_SQL = FACT_CTE + """, m AS (
    SELECT album_name, year * 12 + month AS idx, count(*) AS plays FROM fact
    WHERE album_name IS NOT NULL AND month IS NOT NULL GROUP BY album_name, idx
)
SELECT album_name, (idx - min(idx) OVER (PARTITION BY album_name))::INTEGER AS months_since_first, plays FROM m"""

WEEKDAY_VOLUME_SQL = FACT_CTE + f"""SELECT end_day, count(*) AS plays FROM fact GROUP BY end_day
ORDER BY {WEEKDAY_ORDER.format(c='end_day')}, end_day"""

TRACK_ALBUM_SPREAD_SQL = FACT_CTE + """SELECT track_name, count(DISTINCT album_name) AS album_count,
    count(*) AS plays
FROM fact GROUP BY track_name"""

ARTIST_CREDIT_VOLUME_SQL = FACT_CTE + f""", credits AS (
    SELECT played_ms, list_filter(list_transform(string_split(artist_name, ','), lambda c: trim(c)), lambda c: c <> '') AS c
    FROM fact
), rows AS (
    SELECT played_ms, len(c) AS n, CASE WHEN len(c) = 0 OR c IS NULL THEN [NULL] ELSE c END AS c FROM credits
), one AS (SELECT played_ms, n, unnest(c) AS artist FROM rows)
SELECT artist, count(*) AS plays, count(*) FILTER (WHERE n = 1) AS solo_plays,
    count(*) FILTER (WHERE n > 1) AS shared_plays, {ratio('sum(played_ms)', '3600000')} AS total_hours
FROM one GROUP BY artist"""

RELEASE_YEAR_COMPLETION_SQL = FACT_CTE + f"""SELECT release_year, count(*) AS plays,
    {ratio('sum(least(played_ms, 180000))', 'count(*) * 180000', times=100)} AS completion_pct,
    {ratio('count(*) FILTER (WHERE played_ms >= 180000)', 'count(*)', times=100)} AS full_play_pct
FROM fact GROUP BY release_year"""

LISTENING_STREAKS_SQL = FACT_CTE + """, d AS (
    SELECT DISTINCT try(make_date(year, month, end_date)) AS day FROM fact
), r AS (
    SELECT year(day)::INTEGER AS play_year, day,
        day - (row_number() OVER (PARTITION BY year(day) ORDER BY day))::INTEGER AS run
    FROM d WHERE day IS NOT NULL
), l AS (
    SELECT play_year, run, count(*) AS length, min(day) AS start FROM r GROUP BY play_year, run
), b AS (
    SELECT *, row_number() OVER (PARTITION BY play_year ORDER BY length DESC, start) AS rk FROM l
)
SELECT play_year, (SELECT sum(length) FROM l WHERE l.play_year = b.play_year)::BIGINT AS days_with_plays,
    length AS longest_streak_days, start AS longest_streak_start
FROM b WHERE rk = 1 ORDER BY play_year"""
