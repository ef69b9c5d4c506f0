"""Writers: Parquet tables that are safe to rewrite, and the warehouse that groups them."""
