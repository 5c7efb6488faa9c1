"""Generic DataFrame operators: column names are parameters, nothing here knows taxis."""
