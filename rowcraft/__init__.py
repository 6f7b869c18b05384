"""rowcraft: batch and streaming analytics over ratings, text, weather, people,
purchases, hotel reviews and adjacency graphs, written as Spark DataFrame jobs.

Layout:
  sources/    readers for tables, delimited text, adjacency text and catalogs
  functions/  column expressions shared by many jobs (tokens, units, titles)
  operators/  DataFrame -> DataFrame building blocks (aggregates, joins, search)
  plans/      named jobs: read tables from a folder, run operators, return results
  streaming/  Structured Streaming jobs with idempotent keyed sinks
"""

__version__ = "0.1.0"
