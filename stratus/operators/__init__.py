"""DataFrame -> DataFrame operators of the loader, its views, audits and analytics."""
