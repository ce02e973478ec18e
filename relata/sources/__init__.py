"""Readers of report deliveries and tables, writers of layers, and durable scratch results."""
