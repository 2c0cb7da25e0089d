"""Writers: Parquet result folders, partition replacement, versioned catalog tables and JDBC
targets."""
