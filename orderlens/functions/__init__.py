"""Column expressions that parse and standardise individual values.

All use Spark built-in functions, return null for unparseable input, and behave the same
regardless of the session's time zone, locale or ANSI mode.
"""
