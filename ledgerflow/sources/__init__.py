"""Readers and writers at the edges of the library: Parquet tables,
Avro directories and relational (JDBC) imports."""
