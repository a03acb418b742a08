"""starloom: a star-schema warehouse built from order-entry extracts on Apache Spark.

The package turns normalized order data (geography, customers, parts, order headers and
order lines, plus a customer change feed) into a dimensional model: customer, part, day and
month dimensions with explicit unknown members, a line-level sales fact with exact decimal
measures, daily and monthly periodic snapshots, and the audits, reports, change-data merges
and streaming jobs that a warehouse team runs around them.

Layout:
  functions/  Column builders (date keys, net sales) and their SQL-function publication.
  sources/    Reading source extracts with declared types; storing warehouse tables.
  operators/  Reusable DataFrame operators that know nothing about orders.
  plans/      The warehouse tables, jobs and reports composed from the operators.
  streaming/  Structured Streaming jobs that keep the warehouse current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
