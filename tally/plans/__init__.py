"""The analytics: functions from input DataFrames to result DataFrames."""
