"""Reading and writing the message log, the raw feed and the serving tables
(Parquet folders, catalog tables, JDBC databases, Kafka topics)."""
