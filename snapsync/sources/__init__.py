"""Inputs and outputs: landing zone, XML records, table store, JDBC."""
