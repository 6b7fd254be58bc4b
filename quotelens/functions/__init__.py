"""Column expressions used by the staging job and the leaderboards.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so the expressions stay inside whole-stage code generation.
"""
