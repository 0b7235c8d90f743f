"""Column-level building blocks: rules, text parsing, dates and Avro payloads."""
