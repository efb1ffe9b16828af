"""Job functions. Each takes a session and the folder holding the tables
``customer_records``, ``sales_facts`` and ``lookup_files`` and returns the lazy
DataFrame of one job's result."""
