"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every function here reads the landed and staged tables from ``data_dir`` and
returns a DataFrame; functions that publish or stage data also write their
outputs under the session's shared checkpoint folder.
"""
