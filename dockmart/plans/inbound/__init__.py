"""Inbound goods: expected supplier deliveries versus actual warehouse receipts."""
