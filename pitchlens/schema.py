"""Column names, declared types and fixed vocabularies of the player tables.

The raw ``player_seasons`` table holds one row per player, season
(``fifa_version``) and in-season ratings update. Everything downstream is
expressed over these names, so they live in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Key of a player's row within one season (several ratings updates exist per key).
SEASON_KEY = ["player_id", "fifa_version"]
# Key of one delivered row's content: equal keys are exact copies.
UPDATE_KEY = ["player_id", "fifa_version", "fifa_update"]

# The 40 skill ratings, in the order of the playing-style feature vector.
STYLE_RATINGS = [
    "pace", "shooting", "passing", "dribbling", "defending", "physic",
    "attacking_crossing", "attacking_finishing", "attacking_heading_accuracy",
    "attacking_short_passing", "attacking_volleys",
    "skill_dribbling", "skill_curve", "skill_fk_accuracy", "skill_long_passing",
    "skill_ball_control",
    "movement_acceleration", "movement_sprint_speed", "movement_agility",
    "movement_reactions", "movement_balance",
    "power_shot_power", "power_jumping", "power_stamina", "power_strength",
    "power_long_shots",
    "mentality_aggression", "mentality_interceptions", "mentality_positioning",
    "mentality_vision", "mentality_penalties", "mentality_composure",
    "defending_marking_awareness", "defending_standing_tackle",
    "defending_sliding_tackle",
    "goalkeeping_diving", "goalkeeping_handling", "goalkeeping_kicking",
    "goalkeeping_positioning", "goalkeeping_reflexes",
]
# The six headline ratings kept in narrow player views; the rest are "detailed".
HEADLINE_RATINGS = STYLE_RATINGS[:6]
DETAILED_RATINGS = STYLE_RATINGS[6:]

# The seven forecast features, in feature-vector order (league_level last).
FORECAST_FEATURES = [
    "overall", "potential", "value_eur", "age", "height_cm", "weight_kg", "league_level",
]
CONTRACT_COLUMNS = ["club_joined_date", "club_contract_valid_until_year"]

# Money columns arrive as raw text.
MONEY_COLUMNS = ["value_eur", "wage_eur"]

# The fifteen playing positions a player list may name, goalkeeper first.
POSITIONS = [
    "GK", "CB", "LB", "RB", "LWB", "RWB", "CDM", "CM", "CAM", "LM", "RM", "LW", "RW", "CF", "ST",
]

# Season and administrative columns removed from exported player profiles.
ADMIN_COLUMNS = [
    "fifa_version", "fifa_update", "fifa_update_date", "club_team_id", "club_position",
    "club_jersey_number", "club_loaned_from", "nationality_id", "nation_team_id",
    "nation_position", "nation_jersey_number",
]

_PROFILE_FIELDS = [
    ("player_id", T.LongType()),
    ("fifa_version", T.IntegerType()),
    ("fifa_update", T.IntegerType()),
    ("fifa_update_date", T.DateType()),
    ("loaded_at", T.TimestampType()),
    ("short_name", T.StringType()),
    ("long_name", T.StringType()),
    ("player_positions", T.StringType()),
    ("overall", T.IntegerType()),
    ("potential", T.IntegerType()),
    ("value_eur", T.StringType()),
    ("wage_eur", T.StringType()),
    ("age", T.IntegerType()),
    ("height_cm", T.IntegerType()),
    ("weight_kg", T.IntegerType()),
    ("league_level", T.IntegerType()),
    ("club_team_id", T.LongType()),
    ("club_name", T.StringType()),
    ("league_name", T.StringType()),
    ("club_position", T.StringType()),
    ("club_jersey_number", T.IntegerType()),
    ("club_loaned_from", T.StringType()),
    ("club_joined_date", T.DateType()),
    ("club_contract_valid_until_year", T.IntegerType()),
    ("nationality_id", T.LongType()),
    ("nationality_name", T.StringType()),
    ("nation_team_id", T.LongType()),
    ("nation_position", T.StringType()),
    ("nation_jersey_number", T.IntegerType()),
]

# Declared schema of a raw delivery, in the delivered column order.
PLAYER_SEASONS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in _PROFILE_FIELDS]
    + [T.StructField(n, T.IntegerType(), True) for n in STYLE_RATINGS]
)
PLAYER_SEASONS_COLUMNS = PLAYER_SEASONS_SCHEMA.fieldNames()

# The narrow player view: every column except the 34 detailed ratings.
PROFILE_COLUMNS = [n for n, _ in _PROFILE_FIELDS] + HEADLINE_RATINGS

SCOUT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("route", T.StringType(), True),
    T.StructField("player_ref", T.StringType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("user_agent", T.StringType(), True),
])

# Request routes of the scouting front end.
ROUTE_POTENTIAL = "/judge"
ROUTE_SIMILAR = "/data"

# The season the forecast trains on and the one it scores and searches.
TRAIN_SEASON = 22
SCORE_SEASON = 23
# A predicted league level at or below this means "has potential".
POTENTIAL_THRESHOLD = 1.5
