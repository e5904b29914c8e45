"""SCD Type 2 histories of the fact and forecast tables, and their audit queries."""
