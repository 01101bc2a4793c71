"""blotter: incident-complaint analytics on Spark DataFrames.

The library audits raw complaint exports, summarises them by time, category
and area, tags complaints near venue sites with home-game days taken from
stored schedule pages, fits one least-squares model per radius, site and
category in a single aggregate, and assembles yearly census panels to
correlate with complaint counts.

Operators take and return DataFrames or Columns and never create a session.
Jobs in :mod:`blotter.plans` take ``(spark, tables_dir)`` and return the
result DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
