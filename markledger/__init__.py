"""Loading, validation and reporting of a training provider's assessment results, on Apache Spark."""

__version__ = "0.2.0"
