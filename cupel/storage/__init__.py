"""Named Parquet tables stored under one root folder and registered in the Spark catalog."""
