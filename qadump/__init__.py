"""Spark jobs that turn one-row-per-line XML dumps of question-and-answer sites into typed
tables, JSON exports and data-quality reports.

Entry points by task:

* check a dump without writing: :mod:`qadump.plans.checks`, :func:`qadump.plans.ingest.validate_dump`
* load it: :mod:`qadump.plans.ingest` (one table, the whole dump, resume, quarantine, lookups)
* export records: :mod:`qadump.operators.export`
* report on it: :mod:`qadump.analytics`
* stream vote lines: :mod:`qadump.streaming.votes`
"""
