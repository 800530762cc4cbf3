"""Call-record analytics on Spark: from raw carrier dumps to a call graph and credit-risk scores."""

__version__ = "0.1.0"
