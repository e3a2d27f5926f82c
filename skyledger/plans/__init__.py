"""Named queries: each is a function of a session and a data folder that returns a DataFrame.

Queries read the folder's tables whole and never change them; those that write do so in a new
workspace. Where plain SQL can say what a query returns, that SQL follows it as ``<NAME>_SQL``.
"""
