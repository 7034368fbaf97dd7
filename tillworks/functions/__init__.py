"""Column expressions for money, timestamps, text and CSV fields. All of them run in the JVM."""
