"""Readers and writers for inventories, versioned outputs, scratch tables, CSV and JDBC."""
