"""Writers: versioned result tables, text history, partitioned folders, JDBC and topics."""
