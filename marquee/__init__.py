"""marquee: a Spark-native warehouse for ranked movie-rental charts.

The library turns bulk title catalogs, weekly store charts and landed web
pages / API responses into typed tables, resolves chart titles to catalog ids,
keeps every store's chart as a type-2 slowly changing dimension and joins
ratings, synopses and critic reviews into a small audited warehouse.

Every operator is a function from DataFrames to DataFrames; the jobs in
``marquee.plans`` wire them together and ``marquee.plans.queries`` exposes one
callable of ``(spark, data_root)`` per named query.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
