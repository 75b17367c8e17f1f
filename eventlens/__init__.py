"""Spark analytics for a community-events listing feed.

The package turns raw listing snapshots (title, category, start time, venue,
host, attendance) into a current, enriched table and computes the report
tables of an events dashboard from it: totals, category and topic mixes,
popularity rankings, weekday trends, host leaderboards, venue statistics and
word-cloud term tables.  Every operator is a DataFrame-to-DataFrame function
built from Spark's own expressions, so Catalyst plans and distributes it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
