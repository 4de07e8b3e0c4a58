"""Transaction ingestion: message serialization, parsing and topic auditing."""
