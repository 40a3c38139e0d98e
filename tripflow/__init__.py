"""tripflow: Spark jobs for a city taxi-trip warehouse.

The package turns raw monthly trip files, lookup tables, paged API responses,
keyed catalogue responses and a message topic into a tested star schema,
revenue marts, incrementally maintained tables and event-time window results.
Every job is a function over DataFrames; Spark does all of the work.
"""

__version__ = "0.1.0"
