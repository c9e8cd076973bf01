"""Load staff-list workbooks into typed, validated and audited tables with Apache Spark."""

__version__ = "0.2.0"
