"""DataFrame -> DataFrame operators composed by the plans."""
