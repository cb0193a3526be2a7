"""Text functions on tenant names and slugs, and display labels.

All are native column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLUG_CUT = 48
# Valid slug: 3 to 50 of a-z, 0-9 and '-', no hyphen first or last. \A and \z anchor the
# whole string, so a trailing newline does not slip through as it would with $.
SLUG_PATTERN = r"\A[a-z0-9][a-z0-9-]{1,48}[a-z0-9]\z"


def slugify(name: Column | str) -> Column:
    """Lower-case, turn each run outside a-z0-9 into '-', strip edge hyphens, cut to 48."""
    c = F.lower(F.col(name) if isinstance(name, str) else name)
    c = F.regexp_replace(c, "[^a-z0-9]+", "-")
    c = F.regexp_replace(c, "^-+|-+$", "")
    return F.substring(c, 1, SLUG_CUT)


def is_valid_slug(slug: Column | str) -> Column:
    """True for a valid slug; null and anything else is false."""
    c = F.col(slug) if isinstance(slug, str) else slug
    return F.coalesce(c.rlike(SLUG_PATTERN), F.lit(False))


def storage_base(slug: Column | str) -> Column:
    c = F.col(slug) if isinstance(slug, str) else slug
    return F.translate(c, "-", "_")


def schema_name_for(slug: Column | str, model: Column | str) -> Column:
    """``tenant_<slug>`` with '_' for '-', only for the schema-per-tenant layout."""
    m = F.col(model) if isinstance(model, str) else model
    return F.when(m == "schema_per_tenant", F.concat(F.lit("tenant_"), storage_base(slug)))


def db_name_for(slug: Column | str, model: Column | str) -> Column:
    """``tenant_db_<slug>`` with '_' for '-', only for the database-per-tenant layout."""
    m = F.col(model) if isinstance(model, str) else model
    return F.when(m == "db_per_tenant", F.concat(F.lit("tenant_db_"), storage_base(slug)))


def short_date(ts: Column | str) -> Column:
    """'Jan 5, 2026' in the session time zone (UTC for every job)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "MMM d, yyyy")


def short_id(c: Column | str, n: int = 8) -> Column:
    return F.substring(F.col(c) if isinstance(c, str) else c, 1, n)


def capitalised(c: Column | str) -> Column:
    """First letter upper case, the rest lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
