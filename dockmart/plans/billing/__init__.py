"""Billing for value-added services (VAS), such as labelling, reboxing and pressing."""
