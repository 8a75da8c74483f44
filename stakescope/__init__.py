"""stakescope: weekly centralisation measures of proof-of-stake ledgers on Spark.

The library turns raw ledger exports (transfers, operations, accounts, block
production tables) into weekly series: wealth inequality, graph structure of
the transfer network, distance to validators and the Nakamoto index.  Every
measure is a DataFrame plan in which the ISO week ``period`` (and the
``ledger``) is an ordinary grouping key, so all weeks are computed in one job.
"""

__all__ = ["session"]
