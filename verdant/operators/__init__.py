"""DataFrame operators: day extracts, cleaning and profiles, the facts' joins, log events, quality checks."""
