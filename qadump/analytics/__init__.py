"""Reports over typed dump tables.

Each report is a function of DataFrames (usable on loaded catalog tables) plus a wrapper
taking ``(spark, dump_dir)`` that derives the typed tables from the dump's lines.
"""
