"""DataFrame transformations for cleaning, metrics and audits."""
