"""Predefined reports: functions of ``(spark, data_dir)`` that read a directory of input tables.

Each module has a companion ``*_sql`` module with an independent reference implementation in plain
DuckDB SQL. The tests check that both produce the same results.
"""
