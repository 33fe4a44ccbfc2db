"""Column expressions that run in the JVM and are independent of the host's time zone and locale."""
