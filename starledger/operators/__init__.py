"""DataFrame -> DataFrame operators: layers, keyed state, pages, checks and reports."""
