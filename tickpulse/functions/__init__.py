"""Stateless column expressions shared by all jobs. They run natively in the JVM."""
