"""Pipeline jobs that read stored tables, compose operators and write the tables for the next stage."""
