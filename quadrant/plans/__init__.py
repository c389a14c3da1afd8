"""Query plans: each function takes ``(spark, tables_folder)``, reads the raw
tables it needs from that folder and returns the result as a DataFrame.

Jobs that must also write outputs (ingest jobs, reports, chunk files) have a
``run_*`` form that takes an output folder and replaces what is there. The
plan functions call it with a fresh folder under the session's checkpoint
folder and return what was written, read back, so a caller sees exactly the
persisted result and two calls never disturb each other.

Beside each plan lives, where one exists, a DuckDB statement over the same raw
tables that states the expected result independently; the tests compare both.
"""
