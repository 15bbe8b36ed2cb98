"""DataFrame -> DataFrame operators; none collects data to the driver."""
