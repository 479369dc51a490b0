"""Column expressions for numbers, money, times and CSV text. All run natively in the JVM."""
