"""Billing, contractor settlement and payment reconciliation jobs for Apache Spark."""

__version__ = "0.1.0"
