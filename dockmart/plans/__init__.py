"""Fact tables, reports and audits, organized by business area.

A job is a function ``(spark, source, *, options) -> DataFrame``. The adjacent ``.sql`` file of the same name
contains the equivalent query in plain SQL.
"""
