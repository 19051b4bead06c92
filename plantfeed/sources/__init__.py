"""Sources and sinks: input tables, HTTP feeds, XML, cp949 CSV files and stored Parquet tables."""
