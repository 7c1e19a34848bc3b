"""DataFrame -> DataFrame operators.  Column names are parameters; nothing
here collects data to the driver."""
