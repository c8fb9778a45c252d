"""learnlens: Spark-native analytics over online math-homework activity.

The package turns raw activity tables (action logs, assignments, unit-test
scores, problem and sequence dimensions) into descriptive reports, tutoring
effect tests, skill-domain association rules, wide feature tables, entity
graphs with node vectors, and tree-ensemble models, all as lazy Spark
DataFrame plans.

Layout:
    sources/    table schemas, loading, ingest with quarantine, vector text IO
    functions/  column expressions (ratios, parsers, text cleaning, t-test p)
    operators/  DataFrame -> DataFrame building blocks per subject area
    plans/      whole jobs: load tables from a folder, run, write, return
    streaming/  Structured Streaming versions of the running log counters
"""

__all__ = ["session"]
