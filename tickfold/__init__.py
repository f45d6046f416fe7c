"""tickfold: price-history analytics and portfolio backtesting on Spark DataFrames.

Every operator takes DataFrames and returns a lazy DataFrame; nothing is
collected to the driver and no loop runs over symbols, days or runs.
"""

__version__ = "0.1.0"
