"""General DataFrame operators the warehouse is composed from.

None of them knows about movies: they take column names and orderings.
"""
