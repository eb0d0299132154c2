"""DataFrame -> DataFrame operators of the viewing analytics."""
