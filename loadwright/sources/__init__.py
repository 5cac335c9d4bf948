"""Source readers for Parquet tables, landed and staged text files, and ZIP archives."""
