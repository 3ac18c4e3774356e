"""retentio: customer-retention analytics as Spark jobs.

Clean and profile subscriber extracts, derive and encode churn features, measure their
information about churn, train and evaluate churn models with MLlib, explain scores,
assign retention offers under a budget and watch two snapshots for drift.
"""

__version__ = "0.1.0"
