"""DataFrame -> DataFrame operators of the sentiment flow."""
