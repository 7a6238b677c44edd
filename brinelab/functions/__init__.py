"""Column expressions that run in the JVM and do not depend on ANSI mode or the session time zone."""
