"""Readers and writers for raw files, click deliveries and the intermediate tables shared between stages."""
