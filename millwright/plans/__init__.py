"""Pipeline jobs. Each composes operators, reads its input from paths and writes its tables and reports."""
