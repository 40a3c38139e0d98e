"""Write strategies for Parquet tables and the jobs built on them."""
