"""revlens: subscription-revenue analytics as Spark DataFrame transformations.

The library turns raw CRM, billing, product-usage, support and pricing tables
into customer health and segments, daily recurring-revenue facts, lifetime
value, cohorts, funnels, pricing analysis, projections, executive KPIs, change
history and data-quality reports.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans the whole job and the work scales out with the cluster.
"""

__version__ = "0.1.0"
