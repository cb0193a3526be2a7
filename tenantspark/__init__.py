"""Multi-tenant commerce analytics on Spark.

Tenant-scoped reads across three storage layouts, constrained batch writes with
an audit trail, tenant lifecycle jobs and platform reports, all expressed as
DataFrame operations so that every job covers all tenants in one distributed run.
"""

__version__ = "0.1.0"
