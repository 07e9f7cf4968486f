"""Column expressions. All of them run in the JVM and give the same result with or without ANSI mode."""
