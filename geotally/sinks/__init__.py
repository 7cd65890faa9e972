"""Writers: topics, keyed tables, time-series points, overwritten tables."""
