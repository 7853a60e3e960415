"""cinelake: a Spark-native refinement engine for a movie-ratings lakehouse.

Raw REST collections and CSV exports are validated against declared record
contracts, landed as immutable bronze and quarantine snapshots with manifests,
refined into a Parquet star schema, checked against keys and constraints and
merged into a versioned warehouse.  Every step is a DataFrame transformation,
so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
