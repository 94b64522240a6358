"""Native column expressions that run in the JVM, with no Python UDFs."""
