"""Column expressions. Nothing here triggers a Spark job.

Longer expressions are written as SQL strings, which take one JVM call instead of a dozen per operator. Only
column names and numbers are interpolated into the SQL, never strings from the data.
"""
