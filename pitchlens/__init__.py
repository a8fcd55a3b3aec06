"""pitchlens: player-scouting analytics on Spark.

Functions from DataFrames to DataFrames over a table of rated players per
season: current-row reduction, training sets, a random-forest league
forecast and its evaluation, k-means playing-style clusters, exact and
approximate nearest-player search, request-log answering, ingestion and
streaming upkeep of the current table.
"""

__version__ = "0.1.0"
