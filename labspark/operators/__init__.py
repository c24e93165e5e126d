"""DataFrame -> DataFrame operators of the laboratory back office."""
