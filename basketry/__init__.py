"""basketry: retail sales analytics as Spark DataFrame jobs.

Raw invoice lines go in; cleaned transactions, customer RFM scores and
segments, clusters, revenue forecasts, churn scores, reorder plans, feature
drift checks and sales reports come out.  Every operator is a function from
DataFrame to DataFrame so that Catalyst plans the whole chain at once.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
