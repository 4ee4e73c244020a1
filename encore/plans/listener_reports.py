"""Jobs over exports that carry play and listener ids: the merged play table, sessions and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.expressions import SHORT_PLAY_MS
from encore.operators import closes, listeners, pauses, periods, playlists, recommendations
from encore.schemas import FACT_PARTITIONS
from encore.session import checkpoint_root, work_area
from encore.sources.tables import read_table
from encore.sources.warehouse import overwrite_partitions
from encore.streaming import corrections

VERSION_FIELDS = ["play_id", "revision", "listener_id", "ended_at", "track_name", "album_name", "played_ms"]
VERSION_SCHEMA = (
    "play_id long, revision int, listener_id long, ended_at timestamp, track_name string, album_name string, "
    "played_ms long, year int, month int"
)
# Plays that one task of a merge compares; larger tables take more tasks, not larger ones.
PLAYS_PER_TASK = 500_000


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The stored version of every play, also of plays that are too short or undated to count."""
    return spark.read.schema(VERSION_SCHEMA).parquet(path).where("play_id IS NOT NULL")


def read_merged_plays(spark: SparkSession, path: str) -> DataFrame:
    """Plays of more than 30 seconds with a known end, each once in its latest version."""
    return read_versions(spark, path).where(F.col("ended_at").isNotNull() & (F.col("played_ms") > SHORT_PLAY_MS))


def merge_exports(exports: DataFrame, path: str) -> None:
    """Merge exported plays into the table at ``path``, partitioned by year and month.

    Only months that gain or lose a version are rewritten. A correction also removes the older version
    from another month. Versions that don't count are stored too, so that an older one that arrives later can't
    take their place. A rewritten month holds one row without a play_id, as a month without any row
    would keep its old files. A merge that was cut short is completed by running it again.
    """
    spark = exports.sparkSession
    checkpoint_root(spark)
    date = listeners.utc_date(F.unix_micros("ended_at"))
    new = listeners.current_versions(exports.select(*VERSION_FIELDS))
    new = new.withColumn("year", F.year(date)).withColumn("month", F.month(date)).checkpoint()
    spark.createDataFrame([], VERSION_SCHEMA).write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(path)
    old = read_versions(spark, path)
    tasks = 1 + (old.count() + new.count()) // PLAYS_PER_TASK
    offered = new.select("play_id", F.col("revision").alias("offered")).repartition(tasks, "play_id")
    held = old.select("play_id", F.col("revision").alias("held"), *FACT_PARTITIONS).repartition(tasks, "play_id")
    stale = held.join(offered, "play_id").where("held < offered")
    have = held.select("play_id", "held")
    new = new.repartition(tasks, "play_id")
    fresh = new.join(have, (new["play_id"] == have["play_id"]) & (F.col("held") >= F.col("revision")), "left_anti").checkpoint()
    touched = stale.select(*FACT_PARTITIONS).union(fresh.select(*FACT_PARTITIONS)).distinct().checkpoint()
    # One row per month: sent to where the plays are, instead of gathering each month's plays in one task.
    months = F.broadcast(touched.toDF("_year", "_month"))
    same = old["year"].eqNullSafe(F.col("_year")) & old["month"].eqNullSafe(F.col("_month"))
    kept = old.join(months, same, "left_semi").repartition(tasks, "play_id")
    staying = kept.join(offered, (kept["play_id"] == offered["play_id"]) & (F.col("revision") < F.col("offered")), "left_anti")
    rows = staying.unionByName(fresh).unionByName(touched, allowMissingColumns=True)
    overwrite_partitions(rows.select(*VERSION_FIELDS, *FACT_PARTITIONS).checkpoint(), path)


def merge_play_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports in two deliveries, first versions and then corrections, and read the plays back."""
    exports = read_table(spark, data_dir, "listener_plays")
    path = f"{work_area(spark, 'merge_play_exports')}/plays"
    merge_exports(exports.where("revision = 1"), path)
    merge_exports(exports.where("revision <> 1 OR revision IS NULL"), path)
    return read_merged_plays(spark, path)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: listening sessions, their mean number of plays and mean minutes."""
    return listeners.monthly_sessions(read_table(spark, data_dir, "listener_plays"))


def listener_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of the listeners who started in a month still listens in each later month."""
    return listeners.cohort_retention(read_table(spark, data_dir, "listener_plays"))


def track_recommendations(spark: SparkSession, data_dir: str, until: str = "2026-03-01") -> DataFrame:
    """Ten titles for every listener that they have not played before `until` and are likely to play next."""
    exports = read_table(spark, data_dir, "listener_plays")
    return recommendations.recommend_titles(recommendations.plays_before(exports, until))


def store_months(months: DataFrame, path: str) -> DataFrame:
    """Store the summaries of `months`, replacing those of the same months, and return all that are stored."""
    overwrite_partitions(months, path, ["month"])
    return months.sparkSession.read.schema(months.schema).parquet(path)


def period_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listeners, titles and albums each span of months reached, and how many listeners stayed."""
    plays = periods.plays_by_month(read_table(spark, data_dir, "listener_plays"))
    months = store_months(periods.reach_of_months(plays), f"{work_area(spark, 'period_reach')}/months")
    return periods.reach_of_spans(months)


def period_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most played titles of each span of months."""
    plays = periods.plays_by_month(read_table(spark, data_dir, "listener_plays"))
    months = store_months(periods.titles_of_months(plays), f"{work_area(spark, 'period_charts')}/months")
    return periods.charts_of_spans(months)


def titles_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of titles that share sessions, and how much more often than chance they do."""
    return playlists.titles_together(read_table(spark, data_dir, "listener_plays"))


def pause_forecast(spark: SparkSession, data_dir: str, until: str = "2026-03-01") -> DataFrame:
    """How likely each listener known before `until` is to play nothing in the month that begins there."""
    return pauses.pause_probabilities(read_table(spark, data_dir, "listener_plays"), until)


CLOSE_SCHEMA = (
    "year int, month int, plays long, played_ms long, plays_change long, played_ms_change long, close_year int, close_month int"
)


def read_closes(spark: SparkSession, path: str) -> DataFrame:
    """Everything that the closes below ``path`` published."""
    return spark.read.schema(CLOSE_SCHEMA).parquet(path).select(
        "close_year", "close_month", "year", "month", "plays", "played_ms", "plays_change", "played_ms_change"
    )


def publish_closes(exports: DataFrame, path: str, first: str | None = None, last: str | None = None) -> None:
    """Store the closes of the months from ``first`` to ``last`` (like 2025-04) in which rows arrived.

    Without bounds, all of them. Each close is a partition of its own and other closes stay as they are.
    Rows that arrived later have no influence, so closing a month again, also after a stop halfway, stores the same rows.
    """
    spark = exports.sparkSession
    number = lambda text: int(text[:4]) * 12 + int(text[5:7]) - 1
    arrived = closes.month_number(F.col("arrived_at"))
    known = exports if last is None else exports.where(arrived <= number(last))
    months = sorted(row[0] for row in known.select(arrived.alias("close")).distinct().collect())
    due = [month for month in months if first is None or month >= number(first)]
    spark.createDataFrame([], CLOSE_SCHEMA).write.mode("append").partitionBy("close_year", "close_month").parquet(path)
    if due:
        overwrite_partitions(closes.totals_at_closes(closes.changes_by_close(known), due), path, ["close_year", "close_month"])


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening totals as published at every month's end, with what each close restated."""
    path = f"{work_area(spark, 'monthly_close')}/closes"
    publish_closes(read_table(spark, data_dir, "listener_plays"), path)
    return read_closes(spark, path)


def stream_corrected_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, played time and late plays of every hour, kept up to date from a stream of play versions."""
    root = work_area(spark, "stream_corrected_hours")
    # As a pattern, the path may be one file as well as a folder of files.
    versions = corrections.read_version_stream(spark, f"{data_dir.rstrip('/')}/listener_plays.parque[t]")
    corrections.start_corrected_hours(versions, f"{root}/hours", f"{root}/checkpoint").awaitTermination()
    return corrections.read_corrected_hours(spark, f"{root}/hours")


# Plain-SQL statements of the jobs' results (see encore.plans.sql_text).

_CURRENT_CTE = """WITH current AS (
    SELECT DISTINCT play_id, revision, listener_id, ended_at AT TIME ZONE 'UTC' AS ended, ended_at, track_name, album_name, played_ms
    FROM listener_plays QUALIFY rank() OVER (PARTITION BY play_id ORDER BY revision DESC) = 1
), counted AS (
    SELECT * FROM current WHERE listener_id IS NOT NULL AND ended_at IS NOT NULL AND played_ms > 30000
)"""

MERGE_PLAY_EXPORTS_SQL = _CURRENT_CTE + """
SELECT play_id, revision, listener_id, ended_at, track_name, album_name, played_ms,
    year(ended)::INTEGER AS year, month(ended)::INTEGER AS month
FROM current WHERE ended_at IS NOT NULL AND played_ms > 30000"""

_NUMBERED_CTE = _CURRENT_CTE + """, spans AS (
    SELECT listener_id, play_id, track_name, played_ms, ended, ended - to_milliseconds(played_ms) AS started FROM counted
), marked AS (
    SELECT *, max(ended) OVER (PARTITION BY listener_id ORDER BY started, play_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM spans
), numbered AS (
    SELECT *, sum(CASE WHEN latest IS NULL OR started > latest + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY listener_id ORDER BY started, play_id ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)"""

LISTENING_SESSIONS_SQL = _NUMBERED_CTE + """, sessions AS (
    SELECT max(ended) AS ended, count(*) AS plays, sum(played_ms) AS ms FROM numbered GROUP BY listener_id, session
)
SELECT year(ended)::INTEGER AS year, month(ended)::INTEGER AS month, count(*) AS sessions,
    sum(plays)::DOUBLE / count(*) AS mean_plays, sum(ms)::DOUBLE / 60000 / count(*) AS mean_minutes
FROM sessions GROUP BY 1, 2"""

TITLES_PLAYED_TOGETHER_SQL = _NUMBERED_CTE + """, held AS (
    SELECT DISTINCT listener_id, session, track_name FROM numbered WHERE track_name IS NOT NULL
), titles AS (
    SELECT track_name, count(*) AS n FROM held GROUP BY track_name
), pairs AS (
    SELECT a.track_name AS track_a, b.track_name AS track_b, count(*) AS n
    FROM held a JOIN held b ON a.listener_id = b.listener_id AND a.session = b.session AND a.track_name < b.track_name
    GROUP BY 1, 2
)
SELECT track_a, track_b, p.n AS sessions_together,
    p.n::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT listener_id, session FROM numbered)) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN titles a ON a.track_name = track_a JOIN titles b ON b.track_name = track_b"""

STREAM_CORRECTED_HOURS_SQL = """WITH current AS (
    SELECT DISTINCT play_id, revision, ended_at, played_ms, arrived_at
    FROM listener_plays QUALIFY rank() OVER (PARTITION BY play_id ORDER BY revision DESC) = 1
)
SELECT date_trunc('hour', ended_at) AS hour_start, count(*) AS plays, sum(played_ms)::BIGINT AS played_ms,
    count(*) FILTER (WHERE arrived_at > ended_at + INTERVAL 7 DAY) AS late_plays
FROM current WHERE ended_at IS NOT NULL AND played_ms > 30000 GROUP BY 1"""

MONTHLY_CLOSE_SQL = """WITH arrivals AS (
    SELECT DISTINCT play_id, revision, ended_at AT TIME ZONE 'UTC' AS ended, played_ms,
        date_trunc('month', arrived_at AT TIME ZONE 'UTC') AS arrived
    FROM listener_plays
), closes AS (
    SELECT arrived AS closed, lag(arrived) OVER (ORDER BY arrived) AS preceding FROM (SELECT DISTINCT arrived FROM arrivals)
), known AS (
    SELECT DISTINCT closed, play_id, revision, ended, played_ms FROM closes JOIN arrivals ON arrived <= closed
    QUALIFY rank() OVER (PARTITION BY closed, play_id ORDER BY revision DESC) = 1
), totals AS (
    SELECT closed, date_trunc('month', ended) AS played, count(*) AS plays, sum(played_ms) AS ms
    FROM known WHERE ended IS NOT NULL AND played_ms > 30000 GROUP BY 1, 2
), listed AS (
    SELECT closed, preceding, played FROM closes JOIN (SELECT played, min(closed) AS since FROM totals GROUP BY played) ON closed >= since
)
SELECT year(l.closed)::INTEGER AS close_year, month(l.closed)::INTEGER AS close_month,
    year(l.played)::INTEGER AS year, month(l.played)::INTEGER AS month,
    coalesce(n.plays, 0) AS plays, coalesce(n.ms, 0)::BIGINT AS played_ms,
    coalesce(n.plays, 0) - coalesce(o.plays, 0) AS plays_change, (coalesce(n.ms, 0) - coalesce(o.ms, 0))::BIGINT AS played_ms_change
FROM listed l LEFT JOIN totals n ON n.closed = l.closed AND n.played = l.played
LEFT JOIN totals o ON o.closed = l.preceding AND o.played = l.played"""

LISTENER_COHORT_RETENTION_SQL = _CURRENT_CTE + """, active AS (
    SELECT DISTINCT listener_id, date_trunc('month', ended) AS month FROM counted
), firsts AS (
    SELECT listener_id, min(month) AS cohort FROM active GROUP BY listener_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_listeners FROM firsts GROUP BY cohort
)
SELECT year(cohort)::INTEGER AS cohort_year, month(cohort)::INTEGER AS cohort_month,
    date_diff('month', cohort, month)::INTEGER AS months_since_first, any_value(cohort_listeners) AS cohort_listeners,
    count(*) AS active_listeners, 100.0::DOUBLE * count(*) / any_value(cohort_listeners) AS retention_pct
FROM active JOIN firsts USING (listener_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""

# Exact numbers; the job's estimates equal them while a sketch has room for all values.
PERIOD_REACH_SQL = _CURRENT_CTE + """, dated AS (SELECT *, date_trunc('month', ended)::DATE AS month FROM counted
), months AS (SELECT DISTINCT month FROM dated
), ends AS (SELECT DISTINCT month, listener_id FROM dated)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT listener_id)::DOUBLE AS listeners,
    count(DISTINCT track_name)::DOUBLE AS tracks, count(DISTINCT album_name)::DOUBLE AS albums,
    (SELECT count(*) FROM ends x JOIN ends y USING (listener_id) WHERE x.month = a.month AND y.month = b.month)::DOUBLE AS kept_listeners
FROM months a JOIN months b ON a.month <= b.month JOIN dated d ON d.month BETWEEN a.month AND b.month
GROUP BY a.month, b.month"""
