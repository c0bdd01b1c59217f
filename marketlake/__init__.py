"""marketlake: Spark-native analytics for cryptocurrency market data.

Landed trade frames and REST responses become typed tables; candles,
10-second snapshots, moving averages, cross signals, alerts and reports are
built from them as DataFrame transforms shared by batch and streaming jobs.
"""

__version__ = "0.1.0"
