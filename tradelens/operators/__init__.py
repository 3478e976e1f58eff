"""DataFrame-to-DataFrame operators, grouped by report.

No operator triggers a Spark action, collects rows or calls Python per row:
each one only adds native expressions, joins and aggregates to the plan.
"""
