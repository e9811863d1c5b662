"""DataFrame -> DataFrame operators of the warehouse, presentation layer and reports."""
