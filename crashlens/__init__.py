"""crashlens: a Spark-native collision analytics library.

It loads landed collision records, a public-holiday feed and a zone boundary
layer, cleans and enriches the collisions (holiday calendar join,
point-in-polygon zone join, severity and location features), writes the final
collision table, and builds reports, audits, a star schema, streaming jobs and
models on top of it. Every step is a DataFrame transformation planned by
Catalyst; nothing is collected to the driver except bounded metadata.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
