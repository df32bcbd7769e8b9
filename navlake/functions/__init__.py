"""Scalar and window expressions, built as Spark SQL strings.

Strings compose inside SQL lambda functions, and a projection of a hundred generated columns takes
one JVM call instead of thousands.
"""
