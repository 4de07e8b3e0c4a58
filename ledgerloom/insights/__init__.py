"""Batch reports on customers, accounts, products and traffic."""
