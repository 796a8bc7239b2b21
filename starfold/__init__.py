"""starfold: build and maintain a banking star schema with Spark DataFrames.

Dimensions with surrogate keys, a generated calendar, a monthly account snapshot fact, slowly
changing dimensions, point-in-time key lookups, integrity checks, incremental refreshes driven
by a high-water mark, reporting queries over the star, and streaming ledger jobs.
"""

__version__ = "0.1.0"
