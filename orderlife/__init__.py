"""Customer lifecycle analytics for e-commerce order data, on Spark.

Audits and cleans raw customer, product and order tables, builds an
order-level lifecycle fact (purchase sequence, gaps, cohort, lifetime value)
and answers repeat-purchase, churn, cohort, RFM and lifetime-value questions,
publishing a star schema for reporting tools.
"""
