"""The reports: functions from typed DataFrames to a report DataFrame.

No function here reads a path or runs an action; the caller decides where the
inputs come from and what to do with the result.
"""
