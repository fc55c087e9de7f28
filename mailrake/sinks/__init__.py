"""Writers for the e-mail table: CSV with the archive's conventions, and Parquet."""
