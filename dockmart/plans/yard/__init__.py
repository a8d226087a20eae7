"""Yard jobs covering truck arrivals, docking and departures."""
