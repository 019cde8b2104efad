"""Column expressions shared by the jobs: parsing, ids and view rendering."""
