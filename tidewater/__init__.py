"""tidewater: Spark-native jobs for event logs, streams and machine-learning workloads.

Every operator takes DataFrames (or a folder of Parquet tables) and returns a DataFrame whose
plan Spark can optimise and distribute: ad-funnel reporting, web access-log analytics,
windowed and stateful streams, vehicle tracking, feature preparation, classification,
clustering, recommendation, text and topic analysis, graph analytics, portfolio risk and
genomic interval features.
"""

__version__ = "0.1.0"
