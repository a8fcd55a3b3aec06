"""What the request log says about past answers and about players searched together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.operators.current import one_per_update
from pitchlens.operators.requests import valid_requests
from pitchlens.session import stable
from pitchlens.sqltext import REQUESTS_CTE

KNOWN_COLUMNS = ["fifa_version", "fifa_update", "overall", "potential", "league_level", "club_name"]
TOP_PARTNERS = 20
# Sessions with more players than this don't list their pairs one by one.
LONG_SESSION = 100


def known_states(raw: DataFrame) -> DataFrame:
    """What was known of each player from one load to the next.

    ``since`` is NULL before a player's first load and ``until`` after its last.
    ``known`` is the newest row loaded by then. ``newer_from`` is the first update date
    among the player's rows that come after it, loaded or not.
    """
    rows = one_per_update(raw.select("player_id", "loaded_at", "fifa_update_date", *KNOWN_COLUMNS))
    later = Window.partitionBy("player_id").orderBy("fifa_version", "fifa_update").rowsBetween(1, Window.unboundedFollowing)
    dated = rows.withColumn("newer_from", F.min("fifa_update_date").over(later))
    loads = dated.groupBy("player_id", F.col("loaded_at").alias("since")).agg(
        F.max(F.struct(*KNOWN_COLUMNS, "newer_from")).alias("known"))
    in_time = Window.partitionBy("player_id").orderBy("since")
    states = loads.select("player_id", "since", F.lead("since").over(in_time).alias("until"),
                          F.max("known").over(in_time).alias("known"))
    before = rows.groupBy("player_id").agg(F.min("loaded_at").alias("until"), F.min("fifa_update_date").alias("newer_from"))
    return (states.select("player_id", "since", "until", "known", F.col("known.newer_from").alias("newer_from"))
            .unionByName(before, allowMissingColumns=True))


def lookups_as_of(log: DataFrame, raw: DataFrame) -> DataFrame:
    """The player row known when each valid request came in, and whether a newer one was already published.

    Requests meet a player's states by month as well as by player, so that those
    for a popular player are dealt out over time; a state is sent only to the
    months in which somebody asked for its player.
    """
    month = F.trunc("received_at", "month")
    asked = valid_requests(log).select("request_id", "received_at", "player_id", month.alias("month"))
    begins, ends = F.col("month").cast("timestamp"), F.add_months("month", 1).cast("timestamp")
    states = (asked.select("player_id", "month").distinct().join(known_states(raw), "player_id")
              .filter((F.col("since").isNull() | (F.col("since") < ends)) & (F.col("until").isNull() | (F.col("until") > begins))))
    request, state = asked.alias("request"), states.alias("state")
    valid = ((F.col("request.player_id") == F.col("state.player_id")) & (F.col("request.month") == F.col("state.month"))
             & (F.col("since").isNull() | (F.col("since") <= F.col("received_at")))
             & (F.col("until").isNull() | (F.col("received_at") < F.col("until"))))
    return request.join(state, valid, "left").select(
        "request_id", "received_at", "request.player_id", *[F.col(f"known.{c}").alias(c) for c in KNOWN_COLUMNS],
        F.coalesce(F.col("newer_from") < F.to_date("received_at"), F.lit(False)).alias("outdated"))


def players_searched_together(log: DataFrame, raw: DataFrame, top: int = TOP_PARTNERS,
                              long_session: int = LONG_SESSION) -> DataFrame:
    """For each requested player the ``top`` others that the same sessions looked up, by share of common sessions.

    Sessions of up to ``long_session`` players list their pairs. Players of longer
    ones, such as a crawler's, are grouped by which long sessions they are in: all
    in a group have equally many of those in common with a given player, so only
    the ``top`` with the fewest sessions of their own can matter, apart from those
    that short sessions find anyway. Results don't depend on ``long_session``.
    """
    known = raw.select("player_id").distinct()
    # Requests of one session for one player collapse before anything is joined.
    held = stable(valid_requests_with_session(log).join(known, "player_id", "left_semi"))
    sizes = held.groupBy("session_id").agg(F.count("*").alias("size"))
    long_ids = sizes.filter(F.col("size") > long_session).select("session_id", F.lit(True).alias("long"))
    marked = held.join(long_ids, "session_id", "left").withColumn("long", F.coalesce("long", F.lit(False)))
    players = stable(marked.groupBy("player_id").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list(F.when(F.col("long"), F.col("session_id")))).alias("crowds")))

    short = marked.filter(~F.col("long")).select("session_id", "player_id")
    listed = (short.join(short.withColumnRenamed("player_id", "other_id"), "session_id")
              .filter("player_id <> other_id").groupBy("player_id", "other_id").agg(F.count("*").alias("few")))
    other = players.select(F.col("player_id").alias("other_id"), F.col("n").alias("other_n"), F.col("crowds").alias("other_crowds"))
    by_list = (listed.join(players, "player_id").join(other, "other_id")
               .select("player_id", "n", "other_id", "other_n",
                       (F.col("few") + F.size(F.array_intersect("crowds", "other_crowds"))).alias("sessions")))

    in_group = Window.partitionBy("crowds").orderBy("n", "player_id")
    crowded = players.filter(F.size("crowds") > 0)
    # One more than asked for, since a player is not its own partner.
    leaders = crowded.withColumn("place", F.row_number().over(in_group)).filter(F.col("place") <= top + 1)
    groups = crowded.select("crowds").distinct().select("crowds", F.explode("crowds").alias("session_id"))
    links = (groups.join(groups.withColumnRenamed("crowds", "other_crowds"), "session_id")
             .groupBy("crowds", "other_crowds").agg(F.count("*").alias("sessions")))
    by_crowd = (crowded.join(links, "crowds")
                .join(leaders.select(F.col("crowds").alias("other_crowds"), F.col("player_id").alias("other_id"),
                                     F.col("n").alias("other_n")), "other_crowds")
                .filter("player_id <> other_id").select("player_id", "n", "other_id", "other_n", "sessions"))

    # A pair found both ways has its full number of sessions from the lists.
    pairs = (by_list.unionByName(by_crowd).groupBy("player_id", "other_id")
             .agg(F.max("sessions").alias("sessions"), F.max("n").alias("n"), F.max("other_n").alias("other_n"))
             .withColumn("share", F.col("sessions") / (F.col("n") + F.col("other_n") - F.col("sessions"))))
    best = Window.partitionBy("player_id").orderBy(F.desc("share"), "other_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("player_id", "rank", "other_id", "sessions", "share"))


def valid_requests_with_session(log: DataFrame) -> DataFrame:
    """``session_id`` and ``player_id`` of valid requests, each pair once."""
    sessions = log.select("request_id", "session_id").distinct()
    return valid_requests(log).join(sessions, "request_id").select("session_id", "player_id").distinct()


# Reference SQL: every request compared with every row of its player.
LOOKUPS_AS_OF_SQL = f"""WITH {REQUESTS_CTE},
once AS (SELECT DISTINCT player_id, loaded_at, fifa_update_date, {", ".join(KNOWN_COLUMNS)} FROM player_seasons),
known AS (
  SELECT r.request_id, {", ".join("p." + c for c in KNOWN_COLUMNS)}
  FROM requests r JOIN once p ON p.player_id = r.player_id AND p.loaded_at <= r.received_at
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY p.fifa_version DESC, p.fifa_update DESC) = 1),
newer AS (
  SELECT DISTINCT r.request_id
  FROM requests r LEFT JOIN known k USING (request_id) JOIN once p ON p.player_id = r.player_id
  WHERE p.fifa_update_date < CAST(r.received_at AS DATE)
    AND (k.fifa_version IS NULL OR p.fifa_version > k.fifa_version
         OR p.fifa_version = k.fifa_version AND p.fifa_update > k.fifa_update))
SELECT r.request_id, r.received_at, r.player_id, {", ".join("k." + c for c in KNOWN_COLUMNS)},
       r.request_id IN (SELECT request_id FROM newer) AS outdated
FROM requests r LEFT JOIN known k USING (request_id) WHERE r.player_id IS NOT NULL"""

# Reference SQL: all pairs of every session, then the largest shares.
PLAYERS_SEARCHED_TOGETHER_SQL = f"""WITH {REQUESTS_CTE},
held AS (
  SELECT DISTINCT s.session_id, r.player_id
  FROM requests r JOIN (SELECT DISTINCT request_id, session_id FROM scout_requests) s USING (request_id)
  WHERE r.player_id IN (SELECT player_id FROM player_seasons)),
n AS (SELECT player_id, count(*) AS n FROM held GROUP BY player_id),
pairs AS (
  SELECT a.player_id, b.player_id AS other_id, count(*) AS sessions
  FROM held a JOIN held b ON a.session_id = b.session_id AND a.player_id <> b.player_id GROUP BY ALL),
shares AS (
  SELECT p.*, p.sessions / (x.n + y.n - p.sessions) AS share
  FROM pairs p JOIN n x ON x.player_id = p.player_id JOIN n y ON y.player_id = p.other_id)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY share DESC, other_id) AS rank, other_id, sessions, share
FROM shares QUALIFY rank <= {TOP_PARTNERS}"""
