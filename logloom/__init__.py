"""logloom: web access logs to analysis-ready tables on Spark.

Raw collector lines are parsed into request fields, tracking parameters are
lifted out of query strings, client addresses are placed with IP-range tables,
user agents are classified by an ordered rule table, and the result is written
as an 81-column CSV with rejected lines kept apart.  Around that job sit
reports over the same requests: traffic, visitors, sessions, deliveries and
lookup-table quality.

Every operator takes and returns DataFrames and is built from Spark's own
expressions, so Catalyst can prune, push down and pipeline the work.
"""

__all__ = ["schema"]
