"""Shared column expressions for the fleet's business rules. All of them run inside the JVM."""
