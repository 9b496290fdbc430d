"""I/O for Parquet directories, exports, JSON messages, JDBC and scratch storage."""
