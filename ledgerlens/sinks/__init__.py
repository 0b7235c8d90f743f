"""Writers for files, databases and topics."""
