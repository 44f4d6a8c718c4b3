"""rookery: Spark jobs for monthly archives of chess games in PGN.

Raw archive lines become parsed games (silver), curated quiz games, balanced
samples with an ID index (gold) and keyed documents.  Every step is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans and distributes all of it.
"""

__all__ = ["schemas"]
