"""Similarity, graph and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.plans.events import SESSION_EVENTS, SONG_TRANSITIONS_SQL
from listenlake.plans.inputs import Inputs
from listenlake.plans.loads import INGEST_ARTISTS_SQL, INGEST_SONGS_SQL
from listenlake.plans.reports import WITH_TABLES
from listenlake.reports import affinity, identity

# Connected components CTE. Expects nodes(id) and links(a, b), with each edge in both directions.
# Returns each node's component (identified by its minimum id) and the component size.
_COMPONENTS = """
components AS (
    WITH RECURSIVE reach(id, root) AS (
        SELECT id, id FROM nodes
        UNION SELECT b, root FROM reach JOIN links ON a = id WHERE root < b)
    SELECT id, min(root) AS component, count(*) OVER (PARTITION BY min(root)) AS members
    FROM reach GROUP BY id)"""


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 similar songs for each song, by Jaccard similarity of their sessions."""
    return affinity.similar_songs(Inputs(spark, data_dir).events_by("user_id"))


SIMILAR_SONGS_SQL = f"""
WITH members AS (
    SELECT song_id, user_id, session_no, count(*) OVER (PARTITION BY song_id) AS size
    FROM ({SESSION_EVENTS}) WHERE action = 'play' GROUP BY song_id, user_id, session_no),
pairs AS (
    SELECT a.song_id, b.song_id AS similar_song_id, count(*) AS shared_sessions,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b USING (user_id, session_no)
    WHERE a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id, a.size, b.size HAVING count(*) >= 2)
SELECT song_id,
       (row_number() OVER (
           PARTITION BY song_id ORDER BY similarity DESC, shared_sessions DESC, similar_song_id)
       )::INTEGER AS position,
       similar_song_id, shared_sessions, similarity
FROM pairs QUALIFY position <= 10
"""


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs with similar sets of played songs, with no false negatives."""
    return affinity.similar_listeners(Inputs(spark, data_dir).events)


APPROX_SIMILAR_LISTENERS_SQL = f"""{WITH_TABLES},
members AS (
    SELECT user_id, song_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, song_id FROM play_events) QUALIFY size >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (song_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING count(*) * 10 >= (a.size + b.size - count(*)) * 3
"""


def song_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank songs by PageRank over the graph of transitions between consecutive plays."""
    return affinity.song_influence_rank(Inputs(spark, data_dir).events_by("user_id"))


def _pagerank_iteration_sql(step: int) -> str:
    return f"""
    scores_{step} AS MATERIALIZED (
        SELECT song_id, in_degree, out_degree,
               (0.15 + 0.85 * sum(if(out_degree = 0, score, 0)) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(inflow, 0) AS score
        FROM scores_{step - 1} LEFT JOIN (
            SELECT to_song_id AS song_id, sum(score * probability) AS inflow
            FROM edges JOIN scores_{step - 1} ON song_id = from_song_id GROUP BY to_song_id
        ) USING (song_id))"""


SONG_INFLUENCE_RANK_SQL = f"""{WITH_TABLES},
edges AS MATERIALIZED ({SONG_TRANSITIONS_SQL}),
scores_0 AS MATERIALIZED (
    SELECT song_id, (SELECT count(*) FROM edges WHERE to_song_id = song_id) AS in_degree,
           (SELECT count(*) FROM edges WHERE from_song_id = song_id) AS out_degree,
           1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT song_id FROM play_events)),
{",".join(map(_pagerank_iteration_sql, range(1, 21)))}
SELECT song_id, score, in_degree, out_degree FROM scores_20
"""


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist communities as connected components of the audience overlap graph."""
    inputs = Inputs(spark, data_dir)
    return affinity.artist_communities(inputs.events, inputs.songs)


ARTIST_COMMUNITIES_SQL = f"""{WITH_TABLES},
members AS (
    SELECT artist_id AS id, user_id, count(*) OVER (PARTITION BY artist_id) AS listeners
    FROM play_events JOIN songs USING (song_id) GROUP BY artist_id, user_id),
nodes AS (SELECT DISTINCT id, listeners FROM members),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM members x JOIN members y USING (user_id)
    WHERE x.id <> y.id GROUP BY x.id, y.id, x.listeners, y.listeners
    HAVING count(*) >= 3 AND count(*) * 5 >= x.listeners + y.listeners - count(*)),
{_COMPONENTS}
SELECT id AS artist_id, listeners, (SELECT count(*) FROM links WHERE a = id) AS links,
       component AS community_id, members AS community_size
FROM nodes JOIN components USING (id)
"""


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of artists played in the same session, to seed mixes."""
    inputs = Inputs(spark, data_dir)
    return affinity.frequent_artist_sets(inputs.events_by("user_id"), inputs.songs)


FREQUENT_ARTIST_SETS_SQL = f"""
WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT user_id, session_no, artist_id
    FROM ({SESSION_EVENTS}) JOIN ({INGEST_SONGS_SQL}) USING (song_id) WHERE action = 'play'),
total AS MATERIALIZED (SELECT count(DISTINCT (user_id, session_no)) AS baskets FROM members),
held(user_id, session_no, artist_ids) AS (
    SELECT user_id, session_no, [artist_id] FROM members
    UNION ALL
    SELECT user_id, session_no, list_append(artist_ids, artist_id)
    FROM held JOIN members USING (user_id, session_no) WHERE artist_id > artist_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY artist_ids, artist_id)
            >= greatest(10, (SELECT (baskets + 9999) // 10000 FROM total)))
SELECT artist_ids, len(artist_ids)::INTEGER AS set_size, count(*) AS sessions,
       count(*) / (SELECT baskets FROM total) AS support
FROM held WHERE len(artist_ids) > 1 GROUP BY artist_ids
"""


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map duplicate recordings released under different ids to a canonical song id."""
    return identity.duplicate_recordings(Inputs(spark, data_dir).songs)


DUPLICATE_RECORDINGS_SQL = f"""
WITH nodes AS (
    SELECT song_id AS id, artist_id, replace(lower(song_title), ' ', '') AS title_key, duration_sec
    FROM ({INGEST_SONGS_SQL}) WHERE song_id IS NOT NULL AND title_key <> ''),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM nodes x JOIN nodes y USING (artist_id, title_key)
    WHERE abs(x.duration_sec - y.duration_sec) <= 2),
{_COMPONENTS}
SELECT id AS song_id, artist_id, title_key, component AS canonical_song_id, members AS copies
FROM nodes JOIN components USING (id) WHERE members > 1
"""


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate artist ids by exact or fuzzy name match."""
    return identity.artist_identity_clusters(Inputs(spark, data_dir).artists)


ARTIST_IDENTITY_CLUSTERS_SQL = f"""
WITH nodes AS MATERIALIZED (
    SELECT artist_id AS id, country,
           regexp_replace(lower(coalesce(artist_name, '')), '[^a-z]', '', 'g') AS name_key
    FROM ({INGEST_ARTISTS_SQL})),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM nodes x JOIN nodes y USING (country)
    WHERE length(x.name_key) >= 6 AND length(y.name_key) >= 6
      AND CASE WHEN abs(length(x.name_key) - length(y.name_key)) <= 1
               THEN levenshtein(x.name_key, y.name_key) <= 1 END),
{_COMPONENTS}
SELECT id AS artist_id, name_key, component AS canonical_artist_id, members AS cluster_size
FROM nodes JOIN components USING (id)
"""
