"""Streaming-service queries: genre recommendations, trending titles, catalogue search, playback history.

The title catalogue is a reference table with a known row bound, so its
(title, genre) pairs are broadcast; the user side is never broadcast.
Per-user top-k lists are chosen where the user's watched titles are gathered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import words
from ..operators.joins import bounded_broadcast
from ..operators.ranks import value_ranks
from ..session import fresh_location
from ..sources.tables import REFERENCE_ROW_BOUNDS, Tables
from .storage import store_and_read


def _plays(t: Tables) -> DataFrame:
    titles = bounded_broadcast(t.titles.select("content_id"), REFERENCE_ROW_BOUNDS["titles"])
    return t.playback_events.distinct().join(titles, "content_id")


_BEST = "user_id bigint, best array<struct<content_id:bigint,title:string,affinity:bigint>>"


def recommendations(t: Tables, top: int = 10) -> DataFrame:
    """user_id, best: each user's top unwatched titles by shared genres, as an array of (content_id, title, affinity).

    A title's affinity for a user depends only on its set of genres, so users are scored against genre sets, not
    titles.  Sets are taken by falling affinity until they hold ``top`` unwatched titles; of each, only the first
    ``top`` + (titles of that set the user watched), in content_id order, can make the list.  All of this happens
    where a user's watched titles are gathered, so only those are shuffled.  Rows are sorted by user in each partition.
    """
    # The catalogue is a reference table, which every task needs whole.
    titles = t.titles.filter(F.size("genres") > 0).select("content_id", "title", F.array_sort(F.array_distinct("genres")).alias("genres"))
    shared = t.spark.sparkContext.broadcast([tuple(row) for row in titles.orderBy("content_id").collect()])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        catalogue = shared.value
        ids = np.array([row[0] for row in catalogue], np.int64)
        sets, of_set = {}, np.empty(len(ids), np.int64)
        for i, (_, _, genres) in enumerate(catalogue):
            of_set[i] = sets.setdefault(tuple(genres), len(sets))
        genres = sorted({g for found in sets for g in found if g is not None})
        holds = np.array([[g in found for g in genres] for found in sets], np.int64).reshape(len(sets), len(genres))
        common = holds @ holds.T  # genres that two sets share
        members = [np.flatnonzero(of_set == i) for i in range(len(sets))]
        sizes, free = np.array([len(m) for m in members], np.int64), np.ones(len(ids), bool)

        def best(watched: list[int]) -> list[dict]:
            places = np.searchsorted(ids, watched)
            places = places[ids[np.minimum(places, len(ids) - 1)] == watched] if len(ids) else places[:0]
            seen = np.bincount(of_set[places], minlength=len(sets))
            affinity = seen @ common
            order = np.argsort(-affinity, kind="stable")
            enough = np.searchsorted(np.cumsum((sizes - seen)[order]), top)
            least = max(affinity[order[enough]], 1) if enough < len(order) else 1
            near = [members[i][:top + seen[i]] for i in np.flatnonzero(affinity >= least)]
            if not near:
                return []
            found = np.concatenate(near)
            free[places] = False
            found = found[free[found]]
            free[places] = True
            found = found[np.argsort(found - affinity[of_set[found]] * len(ids))[:top]]
            return [{"content_id": catalogue[i][0], "title": catalogue[i][1], "affinity": int(affinity[of_set[i]])} for i in found.tolist()]

        for batch in batches:
            lists = [best(watched) for watched in batch.column("watched").to_pylist()]
            kind = pa.list_(pa.struct([("content_id", pa.int64()), ("title", pa.string()), ("affinity", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(lists, kind)], ["user_id", "best"])

    # Repeats go first, so a busy account brings at most the catalogue into one task.
    plays = t.playback_events.select("user_id", "content_id").distinct()
    tasks = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    watched = plays.repartition(tasks, "user_id").groupBy("user_id").agg(F.collect_list("content_id").alias("watched"))
    return watched.sortWithinPartitions("user_id").mapInArrow(choose, _BEST).filter(F.size("best") > 0)


def genre_recommendations(spark: SparkSession, data_dir: str, top: int = 10, target: str | None = None) -> DataFrame:
    """Per user, the top unwatched titles by genre affinity; written keyed by user for lookups."""
    recs = recommendations(Tables(spark, data_dir), top).select("user_id", F.posexplode("best").alias("place", "title"))
    laid_out = recs.select("user_id", (F.col("place") + 1).alias("rank"), "title.*")
    return store_and_read(laid_out, target or fresh_location(spark, "genre_recommendations"))


GENRE_RECOMMENDATIONS_SQL = """
WITH plays AS (SELECT DISTINCT p.user_id, p.content_id FROM playback_events p JOIN titles t USING (content_id)),
tg AS (SELECT DISTINCT content_id, unnest(genres) AS genre FROM titles),
ug AS (SELECT p.user_id, tg.genre, count(*) AS w FROM plays p JOIN tg USING (content_id) GROUP BY 1, 2),
c AS (SELECT ug.user_id, tg.content_id, sum(w) AS affinity FROM ug JOIN tg USING (genre)
      WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.user_id = ug.user_id AND p.content_id = tg.content_id)
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY affinity DESC, content_id) AS rank FROM c)
SELECT r.user_id, CAST(r.rank AS INT) AS rank, r.content_id, t.title, CAST(r.affinity AS BIGINT) AS affinity
FROM r JOIN titles t USING (content_id) WHERE r.rank <= 10"""


def recommendation_map(spark: SparkSession, data_dir: str, top: int = 10, target: str | None = None) -> DataFrame:
    """Per user, a map from recommended title id to affinity score, stored for key lookups."""
    scores = F.transform("best", lambda title: F.struct(title["content_id"], title["affinity"].cast("double")))
    maps = recommendations(Tables(spark, data_dir), top).select("user_id", F.map_from_entries(scores).alias("scores"))
    return store_and_read(maps, target or fresh_location(spark, "recommendation_map"))


def trending_leaderboard(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                         days: int = 7) -> DataFrame:
    """Titles ranked by plays in the trailing ``days`` up to ``as_of`` (default: the latest play)."""
    t = Tables(spark, data_dir)
    plays = _plays(t)
    end = F.lit(as_of).cast("timestamp") if as_of else F.lit(plays.agg(F.max("event_ts")).first()[0])
    recent = plays.filter((F.col("event_ts") > end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("event_ts") <= end))
    scores = recent.groupBy("content_id").agg(F.count(F.lit(1)).alias("score"))
    names = bounded_broadcast(t.titles.select("content_id", "title"), REFERENCE_ROW_BOUNDS["titles"])
    # one row per title: the catalogue bound keeps this ranking window small
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), "content_id"))
    return scores.join(names, "content_id").select("content_id", "title", "score", rank.cast("int").alias("rank"))


TRENDING_LEADERBOARD_SQL = """
WITH plays AS (SELECT DISTINCT p.* FROM playback_events p JOIN titles t USING (content_id)),
e AS (SELECT max(event_ts) AS m FROM plays),
s AS (SELECT content_id, count(*) AS score FROM plays, e WHERE event_ts > m - INTERVAL 7 DAY AND event_ts <= m GROUP BY 1)
SELECT s.content_id, t.title, s.score, CAST(row_number() OVER (ORDER BY s.score DESC, s.content_id) AS INT) AS rank
FROM s JOIN titles t USING (content_id)"""


def content_search(spark: SparkSession, data_dir: str, query: str = "faro",
                   genres: Sequence[str] = ("Drama", "Suspenso"), min_rating: float = 4.0) -> DataFrame:
    """Titles with a query word in title or description, one of the genres and a minimum rating."""
    titles = Tables(spark, data_dir).titles
    q = F.array(*[F.lit(w) for w in words_of(query)])
    text_words = F.concat(F.coalesce(words("title"), F.array().cast("array<string>")),
                          F.coalesce(words("description"), F.array().cast("array<string>")))
    hit = (F.arrays_overlap(text_words, q) & F.arrays_overlap(F.col("genres"), F.array(*[F.lit(g) for g in genres]))
           & (F.col("rating_avg") >= min_rating))
    return titles.filter(F.coalesce(hit, F.lit(False))).select("content_id", "title", "rating_avg")


def words_of(text: str) -> list[str]:
    import regex
    return [w for w in regex.split(r"[^\p{L}\p{Nd}]+", text.lower()) if w]


def playback_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Playback history per user and title, newest first, stored clustered by user and title."""
    plays = Tables(spark, data_dir).playback_events.dropDuplicates(["user_id", "content_id", "event_ts"])
    # seq from distributed ranks: one account can hold most plays of a popular title, so a window
    # over (user, title) could put all of them in one task
    keyed = plays.withColumn("_ts", F.unix_micros("event_ts"))
    ranks = value_ranks(keyed, "_ts", ["user_id", "content_id"]).select(
        "user_id", "content_id", "_ts", (F.col("n") - F.col("before")).cast("int").alias("seq"))
    hist = keyed.join(ranks, ["user_id", "content_id", "_ts"]).drop("_ts")
    laid_out = hist.repartitionByRange("user_id", "content_id", "seq").sortWithinPartitions("user_id", "content_id", "seq")
    return store_and_read(laid_out, target or fresh_location(spark, "playback_history"))


PLAYBACK_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (user_id, content_id, event_ts) * FROM playback_events)
SELECT user_id, content_id, event_ts, seconds_played, position_s, device, quality,
       CAST(row_number() OVER (PARTITION BY user_id, content_id ORDER BY event_ts DESC) AS INT) AS seq FROM d"""


CONTENT_SEARCH_SQL = """
SELECT content_id, title, rating_avg FROM titles
WHERE list_contains(list_concat(coalesce(regexp_split_to_array(lower(title), '[^\\p{L}\\p{Nd}]+'), []),
                                coalesce(regexp_split_to_array(lower(description), '[^\\p{L}\\p{Nd}]+'), [])), 'faro')
  AND list_has_any(genres, ['Drama', 'Suspenso']) AND rating_avg >= 4.0"""
