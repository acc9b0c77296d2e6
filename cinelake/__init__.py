"""cinelake: Spark-native catalog and viewing-log analytics.

The package turns landed listing pages, an account export and a viewing log into a
clean movie catalog and a validated star schema (movies, users, watch_sessions), and
answers reports over it.  Every step is a lazy DataFrame transformation; jobs write
their stages as versioned datasets so that a rerun or a lost executor never leaves a
half-written table behind.

Subpackages:
  functions  Column -> Column expressions (dates, labels, exact rounding, seeded hashes)
  sources    landed tables, listing page parsing, CSV stage, bundle export, JDBC sink
  operators  DataFrame -> DataFrame building blocks (dedup, checks, quantiles, top-k)
  plans      the project's jobs: catalog, star load, reports, analyses, refresh
  streaming  Structured Streaming versions of ingest and running counts
"""

__version__ = "0.1.0"
