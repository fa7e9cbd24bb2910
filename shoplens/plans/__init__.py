"""The analyses, grouped by subject.  Each takes DataFrames and returns one."""
