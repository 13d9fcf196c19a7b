"""Analyses of flows, answers, contacts, delivery and data quality.

Each analysis is a DataFrame transformation, followed by a ``(spark, data_dir)`` job that runs it
on the landed tables.
"""
