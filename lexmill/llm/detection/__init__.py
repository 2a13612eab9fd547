"""PII and secret detection using tree models evaluated as Spark expressions."""
