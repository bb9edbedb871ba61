"""DataFrame operators of the medallion pipeline: quality, cleaning, gold, dashboard, audits."""
