"""Business rules as reusable Column expressions, evaluated in the JVM."""
